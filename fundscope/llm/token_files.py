"""Token ids of a corpus in compressed binary shards that can be searched.

Each shard is one file: a wavelet matrix, that is one plane of bits per bit of
the token ids, from the highest, each in the order that results from moving
the rows with a 0 bit before those with a 1 bit in the plane above. With
counts of set bits it answers which token stands at a position, how often a
token occurs before a position and where its k-th occurrence is, without
decoding the rest. Planes are compressed one by one.

Layout of a file: ``WAVM``, the length of the header (unsigned 32-bit
little-endian), the header as JSON, then its parts in order as zstandard
frames: document ids, which of them are not NULL, tokens per document, bit
planes. A line feed may follow. Spark writes and reads the files, so they can
be on any file system that it reaches, and a lost executor leaves no partial file.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fundscope.llm.common import range_cuts, range_of, stage
from fundscope.llm.tokens import word_ids

MAGIC = b"WAVM"


class WaveletMatrix:
    """Token ids of one shard with access, counting and lookup of occurrences."""

    def __init__(self, planes: list[np.ndarray], zeros: list[int], n: int):
        self.planes, self.zeros, self.n = planes, zeros, n  # packed bits, highest plane first
        self._counts: list[np.ndarray] | None = None

    @classmethod
    def build(cls, ids: np.ndarray, bits: int) -> WaveletMatrix:
        row, planes, zeros = ids.astype(np.uint16 if bits <= 16 else np.uint32), [], []
        for b in range(bits - 1, -1, -1):
            ones = (row >> row.dtype.type(b) & row.dtype.type(1)).astype(bool)
            planes.append(np.packbits(ones))
            low = np.compress(~ones, row)
            zeros.append(len(low))
            row = np.concatenate([low, np.compress(ones, row)])
        return cls(planes, zeros, len(ids))

    def tokens(self) -> np.ndarray:
        """All ids in order, by undoing the moves from the lowest plane up."""
        bits = len(self.planes)
        row = np.zeros(self.n, np.uint16 if bits <= 16 else np.uint32)
        for b, (plane, low) in enumerate(zip(self.planes[::-1], self.zeros[::-1], strict=True)):
            ones = np.unpackbits(plane, count=self.n).view(bool)
            above = np.empty_like(row)
            above[np.flatnonzero(~ones)] = row[:low]
            above[np.flatnonzero(ones)] = row[low:] | row.dtype.type(1 << b)
            row = above
        return row.astype(np.uint32)

    def _ones(self, level: int, position: int) -> int:
        """Set bits of a plane before ``position``."""
        if self._counts is None:
            self._counts = [np.concatenate([[0], np.cumsum(np.bitwise_count(p), dtype=np.int64)]) for p in self.planes]
        byte, bit = divmod(position, 8)
        rest = int(self.planes[level][byte]) >> (8 - bit) if bit else 0
        return int(self._counts[level][byte]) + rest.bit_count()

    def access(self, position: int) -> int:
        """The token at ``position``."""
        token = 0
        for level, low in enumerate(self.zeros):
            before = self._ones(level, position)
            bit = self._ones(level, position + 1) - before
            token = token << 1 | bit
            position = low + before if bit else position - before
        return token

    def _range(self, token: int, end: int) -> tuple[int, int]:
        """Where the occurrences of ``token`` before ``end`` lie below the lowest plane."""
        start = 0
        for level, low in enumerate(self.zeros):
            a, b = self._ones(level, start), self._ones(level, end)
            if token >> (len(self.zeros) - 1 - level) & 1:
                start, end = low + a, low + b
            else:
                start, end = start - a, end - b
        return start, end

    def count(self, token: int, end: int | None = None) -> int:
        """Occurrences of ``token`` before ``end`` (default: in the whole shard)."""
        if token >> len(self.planes):
            return 0
        start, end = self._range(token, self.n if end is None else end)
        return end - start

    def occurrence(self, token: int, k: int) -> int:
        """Position of the ``k``-th occurrence of ``token``, counted from 0."""
        if not 0 <= k < self.count(token):
            raise IndexError(f"token {token} has no occurrence {k}")
        low, high = 0, self.n - 1
        while low < high:
            middle = (low + high) // 2
            if self.count(token, middle + 1) > k:
                high = middle
            else:
                low = middle + 1
        return low


def write_shard(ids: np.ndarray, docs: list[int | None], lengths: list[int], **header: int) -> bytes:
    """One shard as the bytes of its file."""
    matrix = WaveletMatrix.build(ids, max(1, int(ids.max(initial=0)).bit_length()))
    keys = np.array([d or 0 for d in docs], "<i8"), np.array([d is not None for d in docs], "u1"), np.array(lengths, "<u8")
    press = zstandard.ZstdCompressor(level=1)
    parts = [press.compress(np.ascontiguousarray(x).tobytes()) for x in (*keys, *matrix.planes)]
    head = json.dumps(header | {"n": len(ids), "zeros": matrix.zeros, "parts": [len(p) for p in parts]}).encode()
    return b"".join([MAGIC, len(head).to_bytes(4, "little"), head, *parts])


def read_shard(content: bytes) -> tuple[dict, list[int | None], np.ndarray, WaveletMatrix]:
    """Header, document ids, tokens per document and wavelet matrix of a shard's file."""
    if content[:4] != MAGIC:
        raise ValueError("not a token shard")
    at = 8 + int.from_bytes(content[4:8], "little")
    head, parts = json.loads(content[8:at]), []
    for size in head["parts"]:
        parts.append(zstandard.decompress(content[at : at + size]))
        at += size
    keys, known = np.frombuffer(parts[0], "<i8").tolist(), np.frombuffer(parts[1], "u1")
    docs = [k if ok else None for k, ok in zip(keys, known, strict=True)]
    planes = [np.frombuffer(p, np.uint8) for p in parts[3:]]
    return head, docs, np.frombuffer(parts[2], "<u8"), WaveletMatrix(planes, head["zeros"], head["n"])


def write_tokens(
    docs: DataFrame, path: str, tokenizer: str, end_id: int = 1, shard_tokens: int = 1 << 21, rows_per_range: int = 5000
) -> None:
    """Tokenize ``docs`` (``doc_id``, ``text``) and write them to ``path`` in ascending ``doc_id``.

    Every document ends in ``end_id``; NULL texts count as empty, NULL ids come
    first, and rows with equal ids are ordered by their text. A shard closes
    with the document that brings it to ``shard_tokens``. A shard's header has
    its ``range`` and its number ``shard`` therein: sorted by both, shards hold
    the whole corpus in order. Texts are shuffled once, by range of ``doc_id``.
    """
    cuts = range_cuts(docs, "doc_id", rows_per_range)
    rows = (
        docs.select(range_of(F.col("doc_id"), cuts).alias("_range"), "doc_id", F.coalesce("text", F.lit("")).cast("binary").alias("text"))
        .repartition("_range")
        .sortWithinPartitions("_range", F.asc_nulls_first("doc_id"), "text")
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, end = word_ids(tokenizer), np.uint32(end_id).tobytes()
        at, shard, held = None, 0, 0
        texts: list[bytes] = []
        keys: list[int | None] = []

        def close() -> pa.RecordBatch:
            nonlocal held
            ids = np.frombuffer(b"".join(texts), "<u4")
            content = write_shard(ids, keys, [len(t) // 4 for t in texts], range=at, shard=shard)
            texts.clear()
            keys.clear()
            held = 0
            return pa.RecordBatch.from_arrays([pa.array([content], pa.binary())], ["content"])

        for batch in batches:
            for place, doc, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if texts and (place != at or held >= shard_tokens):
                    yield close()
                    shard += 1
                if place != at:
                    at, shard = place, 0
                keys.append(doc)
                texts.append(words.encode(text) + end)
                held += len(texts[-1]) // 4
        if texts:
            yield close()

    # As text with one row per file, Spark's writer stores the bytes as they are.
    files = rows.mapInArrow(run, "content binary").select(F.col("content").cast("string").alias("value"))
    files.write.option("maxRecordsPerFile", 1).text(path)


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """Documents of the shards below ``path``, decoded from their wavelet matrices.

    Columns: ``doc_id``, ``n_tokens``, ``ids`` (unsigned 32-bit little-endian), and
    ``range``, ``shard`` and ``place`` (number in the shard), which sort the corpus.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column(0):
                if not len(content.as_py()):
                    continue  # Spark may write an empty file for an empty table
                head, docs, lengths, matrix = read_shard(content.as_py())
                packed, ends = matrix.tokens().astype("<u4").tobytes(), np.cumsum(lengths, dtype=np.int64) * 4
                ids = [packed[e - 4 * n : e] for e, n in zip(ends.tolist(), lengths.tolist(), strict=True)]
                same = [np.full(len(docs), head[k], np.int64) for k in ("range", "shard")]
                columns = [pa.array(docs, pa.int64()), pa.array(lengths.astype(np.int64)), pa.array(ids, pa.binary())]
                columns += [*map(pa.array, same), pa.array(np.arange(len(docs)))]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_tokens", "ids", "range", "shard", "place"])

    schema = "doc_id bigint, n_tokens bigint, ids binary, range bigint, shard bigint, place bigint"
    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path)
    return files.select("content").mapInArrow(run, schema)


def token_index(spark: SparkSession, path: str) -> DataFrame:
    """Where each document lies in the corpus of shards at ``path``: ``doc_id``, ``start`` (ids of all
    documents before it), ``n_tokens``, ``ids_crc32``."""
    found = stage(
        read_documents(spark, path).select(
            "doc_id", "n_tokens", F.crc32("ids").alias("ids_crc32"), "range", "shard", "place"
        ),
        "token_index",
    )
    # Running sums within a range, plus the sum of all ranges before it (one row per range).
    earlier = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = found.groupBy("range").agg(F.sum("n_tokens").alias("_sum"))
    ranges = ranges.select("range", F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_before"))
    inside = Window.partitionBy("range").orderBy("shard", "place")
    start = F.col("_before") + F.sum("n_tokens").over(inside) - F.col("n_tokens")
    return found.join(F.broadcast(ranges), "range").select("doc_id", start.alias("start"), "n_tokens", "ids_crc32")
