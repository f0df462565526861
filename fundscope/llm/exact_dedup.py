"""Exact deduplication by Grace hashing: partition until a table fits, then compare complete contents.

Every task first merges the copies among its own rows, so a text with very
many copies reaches the shuffle a few times at most. Spark then partitions the
remaining texts by their hash. A task whose share is larger than its memory
budget goes on partitioning it, by further bits of the hash, into temporary
files of its own, until each part fits an open-addressing table.
"""

from __future__ import annotations

import hashlib
import pickle
import tempfile
from collections.abc import Iterator
from contextlib import ExitStack

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPACES = b" \t\n\x0b\x0c\r"
FAN_OUT_BITS = 4


class ContentTable:
    """Open addressing with linear probing; equal hashes are told apart by complete content.

    An entry is ``[digest, content, best, rows]``, where ``best`` is the least
    (-characters, NULL id, id) of its rows.
    """

    def __init__(self, slots: int = 1024):
        self.slots: list[int] = [-1] * slots
        self.entries: list[list] = []
        self.bytes = 0

    def _slot(self, digest: bytes, content: bytes) -> int:
        at = int.from_bytes(digest[-8:], "little") % len(self.slots)
        while (i := self.slots[at]) >= 0 and (self.entries[i][0] != digest or self.entries[i][1] != content):
            at = (at + 1) % len(self.slots)
        return at

    def add(self, digest: bytes, content: bytes, best: tuple, rows: int) -> None:
        at = self._slot(digest, content)
        if self.slots[at] >= 0:
            entry = self.entries[self.slots[at]]
            entry[2], entry[3] = min(entry[2], best), entry[3] + rows
            return
        self.slots[at] = len(self.entries)
        self.entries.append([digest, content, best, rows])
        self.bytes += len(content) + 400
        if 2 * len(self.entries) > len(self.slots):
            self.slots = [-1] * (2 * len(self.slots))
            for i, (key, text, _, _) in enumerate(self.entries):
                self.slots[self._slot(key, text)] = i


def grace(records: Iterator[tuple], budget: int, level: int = 0) -> Iterator[list]:
    """Merge (digest, content, best, rows) records with equal content; tables stay below ``budget`` bytes.

    Records that come after the table is full are spread over temporary files
    by the digest's next bits, together with the table's entries, and each file
    is merged on its own. After 16 levels only copies can be left together.
    """
    table = ContentTable()
    for record in records:
        table.add(*record)
        if table.bytes > budget and len(table.entries) > 1 and level < 16:
            break
    else:
        yield from table.entries
        return
    with ExitStack() as open_files:
        parts = [open_files.enter_context(tempfile.TemporaryFile()) for _ in range(1 << FAN_OUT_BITS)]

        def spread(record: tuple | list) -> None:
            bits = int.from_bytes(record[0][:8], "big") >> (64 - FAN_OUT_BITS * (level + 1))
            pickle.dump(tuple(record), parts[bits % len(parts)], protocol=5)

        for entry in table.entries:
            spread(entry)
        del table
        for record in records:
            spread(record)

        def stored(file) -> Iterator[tuple]:
            file.seek(0)
            while True:
                try:
                    yield pickle.load(file)
                except EOFError:
                    return

        for part in parts:
            yield from grace(stored(part), budget, level + 1)
            part.truncate(0)


def merged_copies(docs: DataFrame, budget: int = 64 << 20) -> DataFrame:
    """One row per distinct text: ``digest``, ``keep_id`` and ``group_size``.

    Texts are equal if they are after ASCII white space is deleted. The row with
    the most characters in its original text is kept, then the least ``doc_id``,
    NULL last.
    """
    schema = "digest binary, content binary, chars bigint, doc_id bigint, rows bigint"
    names = [c.split()[0] for c in schema.split(", ")]

    def batch(entries: list[list]) -> pa.RecordBatch:
        columns = [
            pa.array([e[0] for e in entries], pa.binary()),
            pa.array([e[1] for e in entries], pa.binary()),
            pa.array([-e[2][0] for e in entries], pa.int64()),
            pa.array([None if e[2][1] else e[2][2] for e in entries], pa.int64()),
            pa.array([e[3] for e in entries], pa.int64()),
        ]
        return pa.RecordBatch.from_arrays(columns, names)

    def combine(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = ContentTable()
        for rows in batches:
            for doc, text, chars in zip(*(c.to_pylist() for c in rows.columns), strict=True):
                content = (text or b"").translate(None, SPACES)
                table.add(hashlib.sha256(content).digest(), content, (-chars, doc is None, doc or 0), 1)
                if table.bytes > budget:
                    yield batch(table.entries)
                    table = ContentTable()
        yield batch(table.entries)

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = (
            (digest, content, (-chars, doc is None, doc or 0), n)
            for rows in batches
            for digest, content, chars, doc, n in zip(*(c.to_pylist() for c in rows.columns), strict=True)
        )
        out = []
        for entry in grace(records, budget):
            out.append([entry[0], b"", *entry[2:]])
            if len(out) >= 10_000:
                yield batch(out)
                out = []
        yield batch(out)

    rows = docs.select(
        "doc_id", F.col("text").cast("binary").alias("text"), F.coalesce(F.length("text"), F.lit(0)).cast("bigint").alias("chars")
    )
    distinct = rows.mapInArrow(combine, schema).repartition("digest").mapInArrow(merge, schema)
    return distinct.select("digest", F.col("doc_id").alias("keep_id"), F.col("rows").alias("group_size"))


def mark_copies(docs: DataFrame) -> DataFrame:
    """Every row of ``docs`` with its group of equal texts.

    ``docs`` has ``doc_id`` and ``text``. Columns: ``doc_id``, ``keep_id`` (the
    row that stays), ``group_size``, ``kept`` and ``text_sha256`` (of the text
    without white space). NULL texts count as empty. Rows repeated with the same
    ``doc_id`` count separately in ``group_size`` and share ``kept``.
    """

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            found = [hashlib.sha256((t or b"").translate(None, SPACES)).digest() for t in rows.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([rows.column(0), pa.array(found, pa.binary())], ["doc_id", "digest"])

    ids = docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("binary").alias("text"))
    marked = ids.mapInArrow(digests, "doc_id bigint, digest binary").join(merged_copies(docs), "digest")
    return marked.select(
        "doc_id",
        "keep_id",
        "group_size",
        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )
