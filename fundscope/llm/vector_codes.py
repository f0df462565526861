"""Compress vectors to one byte per part with codebooks found by equal-average search.

A vector is cut into equal parts, and each part is replaced by the number of the
nearest entry of its codebook. The codebooks are learned in a few rounds: assign
all parts, then move each entry to the mean of its parts.

The squared distance of two parts is at least the squared gap of their component
sums over their length. So the entries are sorted by component sum, and a part
looks outward from its own sum until that bound exceeds the best distance found.
Parts of similar sums are searched together.

Spark deals the vectors over tasks; a task returns one sum per entry and round.
Only the codebooks, whose size is fixed, pass through the driver.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Components become integers in steps of 1 / SCALE.
SCALE = 1024
#: Parts of similar sums that are searched together, and entries that they are compared with at a time.
TILE, STEP = 512, 32


def integer_parts(vectors: np.ndarray, parts: int) -> np.ndarray:
    """Vectors as whole numbers, by vector, part and place; zeros fill up the last part."""
    whole = np.floor(vectors.astype(np.float64) * SCALE)
    missing = -whole.shape[1] % parts
    return np.pad(whole, ((0, 0), (0, missing))).reshape(len(whole), parts, -1)


def nearest(points: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number and squared distance of each point's nearest entry; the lower number wins a tie."""
    order = np.argsort(entries.sum(axis=1), kind="stable")
    ranked = entries[order]
    sums, squares = ranked.sum(axis=1), (ranked**2).sum(axis=1)
    totals, dim = points.sum(axis=1), points.shape[1]
    rows = np.argsort(totals, kind="stable")
    found, distance = np.zeros(len(points), np.int64), np.zeros(len(points))
    for start in range(0, len(points), TILE):
        tile = rows[start : start + TILE]
        x, total = points[tile], totals[tile]
        own = (x**2).sum(axis=1)
        best, entry = np.full(len(tile), np.inf), np.zeros(len(tile), np.int64)
        low = high = int(np.searchsorted(sums, total[len(tile) // 2]))
        while True:
            # The least gap to the entries that are left on either side; a part whose sum lies beyond them has none.
            below = np.maximum(total - sums[low - 1], 0) if low else np.full(len(tile), np.inf)
            above = np.maximum(sums[high] - total, 0) if high < len(sums) else np.full(len(tile), np.inf)
            down, up = (below**2 <= dim * best) & (low > 0), (above**2 <= dim * best) & (high < len(sums))
            if not (down.any() or up.any()):
                break
            if down.any() and (not up.any() or below.min() <= above.min()):
                seen = slice(max(0, low - STEP), low)
                low = seen.start
            else:
                seen = slice(high, min(len(sums), high + STEP))
                high = seen.stop
            apart = own[:, None] - 2 * (x @ ranked[seen].T) + squares[seen]
            least = apart.min(axis=1)
            number = np.where(apart == least[:, None], order[seen], len(order)).min(axis=1)
            better = (least < best) | ((least == best) & (number < entry))
            best, entry = np.where(better, least, best), np.where(better, number, entry)
        found[tile], distance[tile] = entry, best
    return found, distance


def assign(vectors: pa.Array, books: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The integer parts of a batch of vectors, and the entry and distance of each part."""
    flat = vectors.flatten().to_numpy(zero_copy_only=False)
    points = integer_parts(flat.reshape(len(vectors), -1), len(books))
    found, apart = zip(*(nearest(points[:, p], book) for p, book in enumerate(books)), strict=True)
    return points, np.stack(found, axis=1), np.stack(apart, axis=1)


def moved(rows: DataFrame, books: np.ndarray) -> np.ndarray:
    """The codebooks with each entry at the mean of its parts, rounded down; unused entries stay."""
    parts, size, dim = books.shape

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, counts = np.zeros((parts * size, dim), np.int64), np.zeros(parts * size, np.int64)
        for batch in batches:
            if batch.num_rows:
                points, found, _ = assign(batch.column(0), books)
                places = (found + np.arange(parts) * size).ravel()
                np.add.at(sums, places, points.reshape(-1, dim).astype(np.int64))
                counts += np.bincount(places, minlength=len(counts))
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays(
            [pa.array(used), pa.array(counts[used]), pa.array(list(sums[used]), pa.list_(pa.int64()))], ["place", "n", "sums"]
        )

    partial = rows.select("embedding").mapInArrow(run, "place bigint, n bigint, sums array<bigint>")
    totals = partial.groupBy("place").agg(F.sum("n").alias("n"), *(F.sum(F.col("sums")[i]).alias(f"s{i}") for i in range(dim)))
    out = books.copy()
    for place, n, *sums in totals.collect():  # one row per entry
        out[place // size, place % size] = [s // n for s in sums]
    return out


def compress(vectors: DataFrame, parts: int = 4, size: int = 256, rounds: int = 4) -> tuple[DataFrame, np.ndarray]:
    """Codes of all usable ``vectors`` and the codebooks (part, entry, place) that they refer to.

    ``vectors`` has ``vec_id``, ``embedding`` and ``label``. Rows are left out
    whose embedding is NULL or empty, holds NULL, NaN or infinity, or has another
    length than that of the smallest ``vec_id``. The codebooks start as the
    vectors of the ``size`` smallest ids (fewer if there are fewer; NULL ids come
    last). Repeated rows are each coded. Columns: ``vec_id``, ``label``, ``code``
    (one byte per part) and ``error`` (squared distance in whole steps). Errors
    are exact for components up to about 8,000 in size and rounded beyond.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    usable = vectors.select("vec_id", "embedding", "label").where((F.size("embedding") > 0) & finite)
    order = F.asc_nulls_last("vec_id"), F.col("embedding")
    least = usable.orderBy(*order).first()
    if least is None:
        return usable.select("vec_id", "label", F.lit(b"").alias("code"), F.lit(0).cast("bigint").alias("error")), np.empty((parts, 0, 0))
    usable = usable.where(F.size("embedding") == len(least["embedding"]))
    first = [r["embedding"] for r in usable.orderBy(*order).limit(size).collect()]
    books = integer_parts(np.array(first, np.float64), parts).transpose(1, 0, 2)
    for _ in range(rounds):
        books = moved(usable, books)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                _, found, apart = assign(batch.column(1), books)
                codes = pa.array([c.tobytes() for c in found.astype(np.uint8)], pa.binary())
                error = np.minimum(apart.sum(axis=1), 2.0**62).astype(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), batch.column(2), codes, pa.array(error)], ["vec_id", "label", "code", "error"]
                )

    types = dict(usable.dtypes)
    return usable.mapInArrow(run, f"vec_id {types['vec_id']}, label {types['label']}, code binary, error bigint"), books


def books_digest(books: np.ndarray) -> str:
    """SHA-256 of all entries' components in order, as comma-joined decimal numbers."""
    return hashlib.sha256(",".join(str(int(x)) for x in books.ravel()).encode()).hexdigest()


def with_label_error(codes: DataFrame) -> DataFrame:
    """``codes`` with ``label_error``, the error summed over all vectors of a label; NULL labels count as one."""
    totals = codes.groupBy("label").agg(F.sum("error").alias("label_error")).withColumnRenamed("label", "_label")
    return codes.join(totals, F.col("label").eqNullSafe(F.col("_label"))).drop("_label")
