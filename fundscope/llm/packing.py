"""Pack documents into training sequences of equal length with balanced attention cost.

Every task tokenizes its documents and packs them in pools of about
``pool`` sequences, so nothing is shuffled and memory is bounded by a pool and
the longest document. Within a pool, documents are taken from the most to the
least costly, and each goes to the cheapest sequence that still has room for
it; a document that fits nowhere whole is cut to fill the roomiest sequences.
What is left when all sequences of a pool are full moves on to the next pool.
The last pool ends in sequences whose lengths are powers of two, so no
sequence needs padding.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundscope.llm.tokens import word_ids

PIECES = "doc_id bigint, start bigint, length bigint, ids binary, doc_tokens bigint, sequence_id bigint, offset bigint"


def cost(length: np.ndarray | int, quadratic: float) -> np.ndarray | float:
    """Estimated cost of attending over one piece: linear plus quadratic in its length."""
    return length + quadratic * length * length


def assign(lengths: list[int], rooms: list[int], quadratic: float) -> list[tuple[int, int, int, int, int]]:
    """Place pieces into sequences with ``rooms`` tokens each: (piece, start, length, sequence, offset).

    Pieces are placed in descending order of length. What finds no room is left out.
    """
    room, load, filled = np.array(rooms, np.int64), np.zeros(len(rooms)), np.zeros(len(rooms), np.int64)
    placed = []
    for piece in sorted(range(len(lengths)), key=lambda i: (-lengths[i], i)):
        start, left = 0, lengths[piece]
        while left and len(room):
            fits = np.flatnonzero(room >= left)
            to = int(fits[load[fits].argmin()]) if len(fits) else int(room.argmax())
            part = min(left, int(room[to]))
            if not part:
                break
            placed.append((piece, start, part, to, int(filled[to])))
            room[to] -= part
            filled[to] += part
            load[to] += cost(part, quadratic)
            start, left = start + part, left - part
    return placed


def powers_of_two(n: int) -> list[int]:
    """Powers of two that add up to ``n``, largest first."""
    return [1 << b for b in range(n.bit_length() - 1, -1, -1) if n >> b & 1]


def pack(
    docs: DataFrame, tokenizer: str, length: int = 2048, end_id: int = 1, quadratic: float = 1 / 4096, pool: int = 256
) -> DataFrame:
    """Pieces of documents with their place in a sequence: one row per piece.

    ``docs`` has ``doc_id`` and ``text``. Columns: ``doc_id``, ``start`` (ids of
    the document before the piece), ``length``, ``ids`` (unsigned 32-bit
    little-endian token ids), ``doc_tokens`` (ids of the whole document, the end
    id included), ``sequence_id`` and ``offset`` in that sequence. NULL texts
    count as empty and give the end id alone. Each input row is packed on its
    own, so repeated rows and repeated or NULL ``doc_id`` give their own pieces.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, end = word_ids(tokenizer), np.uint32(end_id).tobytes()
        sequence = TaskContext.get().partitionId() << 33
        waiting: list[tuple] = []  # doc_id, start, ids, doc_tokens
        out: list[tuple] = []
        held = written = 0

        def batch() -> pa.RecordBatch:
            columns = list(zip(*out, strict=True)) or [()] * 7
            kinds = [pa.int64()] * 3 + [pa.binary()] + [pa.int64()] * 3
            names = ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]
            made = pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names)
            out.clear()
            return made

        def close(rooms: list[int]) -> None:
            nonlocal sequence, waiting, held
            done = [0] * len(waiting)
            for i, start, part, to, offset in assign([len(w[2]) // 4 for w in waiting], rooms, quadratic):
                doc, first, ids, total = waiting[i]
                out.append((doc, first + start, part, ids[4 * start : 4 * (start + part)], total, sequence + to, offset))
                done[i] += part
            sequence += len(rooms)
            waiting = [
                (doc, first + n, ids[4 * n :], total)
                for (doc, first, ids, total), n in zip(waiting, done, strict=True)
                if 4 * n < len(ids)
            ]
            held = sum(len(w[2]) for w in waiting) // 4

        for rows in batches:
            for doc, text in zip(rows.column(0).to_pylist(), rows.column(1).to_pylist(), strict=True):
                ids = words.encode(text) + end
                total = len(ids) // 4
                whole = total // length * length
                for start in range(0, whole, length):  # full sequences of one document
                    out.append((doc, start, length, ids[4 * start : 4 * (start + length)], total, sequence, 0))
                    sequence += 1
                    written += length
                    if written >= pool * length:
                        yield batch()
                        written = 0
                if whole < total:
                    waiting.append((doc, whole, ids[4 * whole :], total))
                    held += total - whole
                if held >= pool * length:
                    close([length] * (held // length))
                    yield batch()
                    written = 0
        close([length] * (held // length) + powers_of_two(held % length))
        yield batch()

    return docs.select("doc_id", F.col("text").cast("binary").alias("text")).mapInArrow(run, PIECES)
