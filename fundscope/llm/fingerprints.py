"""Document fingerprints from prefix polynomial hashes.

A text's prefix hashes answer whether any two of its spans, or spans of two
texts, are equal, and a binary search over them finds how far two texts agree
from given positions. Two 31-bit moduli together make chance equality of
spans about 1 in 2^62.

The fingerprint holds the text's length, its whole hash and its smallest span
hashes: a uniform sample of its distinct spans of ``SPAN`` characters. Two
fingerprints therefore estimate how large a share of their spans two texts
have in common.
"""

from __future__ import annotations

import hashlib
from base64 import b64encode
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundscope.llm.common import range_cuts, range_of

BASE, MODULI = 1_000_003, (2_147_483_647, 2_147_483_629)
SPAN, SAMPLE = 16, 64

_powers: list[np.ndarray] = []


def powers(n: int) -> list[np.ndarray]:
    """For each modulus, the powers 0..n of BASE and then those of its inverse; grown by doubling and kept."""
    if not _powers or len(_powers[0]) <= n:
        size = 1 << max(12, int(n).bit_length())
        _powers.clear()
        for p in MODULI:
            for base in (BASE, pow(BASE, -1, p)):
                table = np.ones(1, np.uint64)
                while len(table) < size:
                    table = np.concatenate([table, table * np.uint64(pow(base, len(table), p)) % np.uint64(p)])
                _powers.append(table)
    return _powers


class PrefixHashes:
    """Hashes of all prefixes of a text: entry i covers its first i characters."""

    def __init__(self, prefixes: list[np.ndarray]):
        self.prefixes = prefixes

    def __len__(self) -> int:
        return len(self.prefixes[0]) - 1

    @classmethod
    def of(cls, text: str) -> PrefixHashes:
        codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4").astype(np.uint64) + np.uint64(1)
        table, out = powers(len(codes)), []
        for k, p in enumerate(MODULI):
            terms = codes * table[2 * k][: len(codes)] % np.uint64(p)
            out.append(np.concatenate([np.zeros(1, np.uint64), np.cumsum(terms) % np.uint64(p)]))
        return cls(out)

    def spliced(self, keep: int, other: PrefixHashes, take: int) -> PrefixHashes:
        """Hashes of this text's first ``keep`` characters followed by the other's first ``take``."""
        table, out = powers(keep + take), []
        for k, p in enumerate(MODULI):
            own, new = self.prefixes[k], other.prefixes[k]
            moved = (own[keep] + new[1 : take + 1] * table[2 * k][keep]) % np.uint64(p)
            out.append(np.concatenate([own[: keep + 1], moved]))
        return PrefixHashes(out)

    def spans(self, length: int) -> np.ndarray:
        """A 62-bit hash of every span of ``length`` characters, equal for equal spans."""
        table, n = powers(len(self)), len(self) - length + 1
        parts = []
        for k, p in enumerate(MODULI):
            h = self.prefixes[k]
            parts.append((h[length:] + np.uint64(p) - h[:n]) % np.uint64(p) * table[2 * k + 1][:n] % np.uint64(p))
        return parts[0] << np.uint64(31) | parts[1]

    def span(self, start: int, length: int) -> tuple[int, ...]:
        table = powers(start + length)
        return tuple(
            (int(h[start + length]) - int(h[start])) * int(table[2 * k + 1][start]) % p
            for k, (h, p) in enumerate(zip(self.prefixes, MODULI, strict=True))
        )

    def common_extension(self, start: int, other: PrefixHashes, other_start: int) -> int:
        """How many characters agree from ``start`` here and ``other_start`` there."""
        low, high = 0, min(len(self) - start, len(other) - other_start)
        while low < high:
            middle = (low + high + 1) // 2
            if self.span(start, middle) == other.span(other_start, middle):
                low = middle
            else:
                high = middle - 1
        return low

    def sample(self) -> np.ndarray:
        """The smallest distinct span hashes, at most SAMPLE of them; a shorter text is one span."""
        n = len(self)
        if not n:
            return np.empty(0, np.uint32)
        mixed = self.spans(min(n, SPAN)) * np.uint64(0x9E3779B97F4A7C15)
        mixed = ((mixed ^ mixed >> np.uint64(29)) * np.uint64(0xBF58476D1CE4E5B9) >> np.uint64(32)).astype(np.uint32)
        if len(mixed) > 64 * SAMPLE:  # most likely the smallest are among the few below this bound
            few = np.unique(mixed[mixed < np.uint32((1 << 32) // len(mixed) * 8 * SAMPLE)])
            if len(few) >= SAMPLE:
                return few[:SAMPLE]
        return np.unique(mixed)[:SAMPLE]


def written(hashes: PrefixHashes, sample: np.ndarray) -> str:
    """The fingerprint as text: length, whole hash, span sample."""
    whole = "".join(f"{int(h[-1]):08x}" for h in hashes.prefixes)
    return f"{len(hashes):x}-{whole}-{b64encode(sample.astype('<u4').tobytes()).decode()}"


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """Estimated share of distinct spans that two texts have in common; 1 for two empty texts."""
    union = np.union1d(a, b)[: max(len(a), len(b))]
    if not len(union):
        return 1.0
    return float(np.isin(np.intersect1d(a, b), union, assume_unique=True).sum()) / len(union)


RESULT = (
    "doc_id bigint, n_chars bigint, edited_sha256 string, fingerprint string, edited_fingerprint string, "
    "near_edited double, near_next double, common_prefix bigint"
)


def compare_with_edits(docs: DataFrame, rows_per_range: int = 2000) -> DataFrame:
    """Fingerprint every text, the text with its last third replaced, and compare the two.

    ``docs`` has ``doc_id`` and ``text``. The edited text ends in the beginning
    of the next document in descending ``doc_id``, the first one following the
    last. ``near_edited`` and ``near_next`` are the likeness of the text's
    fingerprint to the edited text's and to the next document's;
    ``common_prefix`` is how many characters text and edited text share from
    the start. NULL texts count as empty. NULL ids come last, and rows with
    equal ids are ordered by their text. An empty table gives no rows.

    Texts are shuffled once, by range of ``doc_id``. The first document of every
    range is also sent to the range before it, which needs it as the next one.
    """
    cuts = range_cuts(docs, "doc_id", rows_per_range)
    last = len(cuts)
    found = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), range_of(F.col("doc_id"), cuts).alias("_range"))
    # One row per range, so both lists are bounded by the number of ranges.
    tops = {r["_range"]: r["top"] for r in found.groupBy("_range").agg(F.max("doc_id").alias("top")).collect()}
    order = sorted(tops, reverse=True)
    before = {r: order[i - 1] for i, r in enumerate(order)}  # of the first range: the last
    # The range that needs this row as its next document, NULL if none does.
    previous = F.element_at(F.lit([before.get(r, -1) for r in range(last + 1)]).cast("array<int>"), F.col("_range") + 1)
    highest = F.element_at(F.lit([tops.get(r) for r in range(last + 1)]).cast("array<bigint>"), F.col("_range") + 1)
    lent = F.when(F.col("doc_id").eqNullSafe(highest), F.array(F.struct(previous.alias("to"), F.lit(1).alias("lent"))))
    own = F.array(F.struct(F.col("_range").cast("int").alias("to"), F.lit(0).alias("lent")))
    none = F.array().cast("array<struct<to:int,lent:int>>")
    sent = found.select("doc_id", "text", F.explode(F.concat(own, F.coalesce(lent, none))).alias("_at"))
    rows = (
        sent.select("_at.*", "doc_id", "text")
        .repartition("to")
        .sortWithinPartitions("to", "lent", F.desc_nulls_last("doc_id"), "text")
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None  # the document that waits for the next one
        for batch in batches:
            out = []
            for to, lent, doc, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if held and held[0] != to:
                    held = None
                if lent and not held:
                    continue  # a further row with the id of the first document
                hashes = PrefixHashes.of(text)
                new = (to, doc, text, hashes, hashes.sample())
                if held:
                    _, doc_id, old, own_hashes, sample = held
                    cut = len(old) // 3
                    edited = old[: len(old) - cut] + text[:cut]
                    spliced = own_hashes.spliced(len(old) - cut, hashes, min(cut, len(text)))
                    other = spliced.sample()
                    out.append(
                        (
                            doc_id,
                            len(old),
                            hashlib.sha256(edited.encode("utf-8", "replace")).hexdigest(),
                            written(own_hashes, sample),
                            written(spliced, other),
                            likeness(sample, other),
                            likeness(sample, new[4]),
                            own_hashes.common_extension(0, spliced, 0),
                        )
                    )
                held = None if lent else new
            kinds = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string(), pa.float64(), pa.float64(), pa.int64()]
            names = [c.split()[0] for c in RESULT.split(", ")]
            columns = list(zip(*out, strict=True)) or [()] * len(kinds)
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names)

    return rows.mapInArrow(run, RESULT)
