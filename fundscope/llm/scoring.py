"""Score texts with a context-tree-weighting model of their bytes.

The model codes a text as its lower-cased words, joined by single spaces, and
one end. A byte is eight binary decisions. The context of a decision is the
bits already known of its byte and up to ``DEPTH`` bytes before it. At every
depth a Krichevsky-Trofimov estimate gives the decision's probability;
context-tree weighting mixes all depths by how well each has predicted the
training text.

The trained model gives every byte string (context and next byte) one
probability, so the tree is weighted once per distinct string:

1. Blocks of documents count their byte strings and words; the counts, which
   grow with the corpus, are added up.
2. Strings are grouped by their last two context bytes, and each group weights
   its own contexts. The two upper levels, at most 256 x 255 nodes, are weighted
   by themselves and added to every group.
3. The strings' probabilities go back to the blocks that contain them, where
   they are summed up per document.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundscope.llm.common import stage

DEPTH = 5
END = b"\n"
HALF = math.log(0.5)


def spelled(text: bytes) -> bytes:
    """A text as the model codes it, after a start that is the same for all texts."""
    return b"\n" * (DEPTH - 1) + b" " + b" ".join(text.lower().split()) + END


def byte_strings(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The strings of some spelled texts, in order, and how many each text has.

    A string is DEPTH bytes of context and the coded byte as one integer.
    """
    codes = np.frombuffer(b"".join(texts), np.uint8)
    n = len(codes) - DEPTH
    strings = codes[:n].astype(np.int64)
    for i in range(1, DEPTH + 1):
        strings <<= 8
        strings |= codes[i : i + n]
    # An end is only followed by the next text's start, which isn't coded.
    coded = codes[DEPTH - 1 : -1] != END[0]
    return strings[coded], np.array([len(t) - DEPTH for t in texts])


def chunks(table: pa.Table, size: int = 4 << 20) -> Iterator[tuple[list[int], list[bytes]]]:
    """Row numbers and spelled texts of a table in chunks of about ``size`` bytes."""
    rows: list[int] = []
    texts: list[bytes] = []
    held = 0
    for i, text in enumerate(table.column("text")):
        rows.append(i)
        texts.append(spelled(text.as_py()))
        held += len(texts[-1])
        if held >= size:
            yield rows, texts
            rows, texts, held = [], [], 0
    if rows:
        yield rows, texts


def finder(keys: np.ndarray) -> Callable[[np.ndarray], np.ndarray]:
    """A function that gives the positions in ``keys``, distinct and ascending, of strings that are all there.

    A table with at least four slots a key finds most strings at once. Binary
    search finds those whose slot holds another key.
    """
    factor, shift = np.uint64(0x9E3779B97F4A7C15), np.uint64(62 - len(keys).bit_length())

    def slot(strings: np.ndarray) -> np.ndarray:
        return (strings.view(np.uint64) * factor >> shift).view(np.int64)

    table = np.zeros(4 << len(keys).bit_length(), np.int32)
    table[slot(keys)] = np.arange(len(keys))

    def find(strings: np.ndarray) -> np.ndarray:
        places = table[slot(strings)]
        others = np.flatnonzero(keys[places] != strings)
        places[others] = np.searchsorted(keys, strings[others])
        return places

    return find


def log_gamma(x: np.ndarray) -> np.ndarray:
    """Natural logarithm of the gamma function for x >= 0.5, by Stirling's series above 8."""
    low, shift = x.astype(np.float64), np.zeros(len(x))
    while (small := low < 8).any():
        shift[small] += np.log(low[small])
        low[small] += 1
    series = 1 / (12 * low) - 1 / (360 * low**3) + 1 / (1260 * low**5)
    return (low - 0.5) * np.log(low) - low + 0.5 * math.log(2 * math.pi) + series - shift


def estimate(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """Krichevsky-Trofimov log probability of a sequence with these counts."""
    return log_gamma(zeros + 0.5) + log_gamma(ones + 0.5) - log_gamma(zeros + ones + 1.0) - math.log(math.pi)


def weigh(zeros: np.ndarray, ones: np.ndarray, below: np.ndarray | None) -> tuple[np.ndarray, np.ndarray]:
    """Weighted log probability of nodes, and the share of their own estimate in it.

    ``below`` is the sum of the weighted log probabilities of the nodes one byte deeper.
    """
    own = estimate(zeros, ones)
    if below is None:
        return own, np.ones(len(own))
    both = np.logaddexp(own, below) + HALF
    return both, np.exp(own + HALF - both)


def subtree(strings: np.ndarray, counts: np.ndarray, top: int) -> tuple[dict, np.ndarray]:
    """Weight all contexts of some strings from DEPTH bytes up to ``top`` bytes.

    ``strings`` are distinct and ascending, and hold all strings of their
    ``top`` last context bytes. Returns the nodes at ``top`` (last context byte,
    node, counts, weighted log probability), and for every string and bit the
    probability of its bit at ``top``, NaN where the context is new.
    """
    following = strings & 255
    chance = np.full((8, len(strings)), np.nan)
    tops = []
    for b in range(8):  # decisions from the highest bit of the next byte down
        bit, node = following >> (7 - b) & 1, (1 << b) | following >> (8 - b)
        below = None
        inverses, nodes_at = {}, {}
        for depth in range(DEPTH, top - 1, -1):
            context = strings >> 8 & ((1 << 8 * depth) - 1)
            keys, first, inverse = np.unique(context << 8 | node, return_index=True, return_inverse=True)
            zeros = np.bincount(inverse, counts * (1 - bit), len(keys))
            ones = np.bincount(inverse, counts * bit, len(keys))
            if below is not None:
                deeper_first, deeper_weighted = below
                children = np.bincount(inverse[deeper_first], deeper_weighted, len(keys))
                weighted, share = weigh(zeros, ones, children)
            else:
                weighted, share = weigh(zeros, ones, None)
            below = first, weighted
            inverses[depth], nodes_at[depth] = inverse, (zeros, ones, share)
        for depth in range(DEPTH, top - 1, -1):  # from the deepest context up
            zeros, ones, share = (x[inverses[depth]] for x in nodes_at[depth])
            chance[b] = mixed(zeros, ones, share, bit, chance[b])
        tops.append((strings[first] >> 8 & 255, node[first], *nodes_at[top][:2], weighted))
    names = "context", "node", "zeros", "ones", "weighted"
    return {k: np.concatenate([t[i] for t in tops]) for i, k in enumerate(names)}, chance


def mixed(zeros: np.ndarray, ones: np.ndarray, share: np.ndarray, bit: np.ndarray, deeper: np.ndarray) -> np.ndarray:
    """Probability of ``bit``: the node's own estimate mixed with the deeper one; NaN for nodes never seen."""
    own = (np.where(bit == 1, ones, zeros) + 0.5) / (zeros + ones + 1)
    return np.where(zeros + ones == 0, np.nan, np.where(np.isnan(deeper), own, share * own + (1 - share) * deeper))


def upper_levels(rows: list) -> tuple[np.ndarray, np.ndarray]:
    """Nodes with no and with one byte of context from the sums below them.

    Both as arrays [zeros, ones, share] by node (and by context byte).
    """
    one = np.zeros((3, 256, 256))
    below = np.zeros((256, 256))
    for r in rows:
        one[0, r["context"], r["node"]], one[1, r["context"], r["node"]] = r["zeros"], r["ones"]
        below[r["context"], r["node"]] = r["weighted"]
    weighted, share = weigh(one[0].ravel(), one[1].ravel(), below.ravel())
    one[2] = share.reshape(256, 256)
    none = np.stack([one[0].sum(0), one[1].sum(0), np.ones(256)])
    none[2] = weigh(none[0], none[1], np.where(one[0] + one[1] > 0, weighted.reshape(256, 256), 0).sum(0))[1]
    return none, one


def string_scores(strings: DataFrame, group_rows: int = 200_000) -> DataFrame:
    """log10 probability of the last byte of every byte string: ``string``, ``score``.

    ``strings`` has distinct ``string`` and its training count ``n``, which may be
    0. Contexts with the same last two bytes stay together; groups have about
    ``group_rows`` strings.
    """
    groups = max(1, -(-strings.count() // group_rows))
    group = F.pmod(F.xxhash64(F.shiftright("string", 8).bitwiseAND(0xFFFF)), F.lit(groups)).alias("group")

    def ordered(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        found, n = (table.column(c).to_numpy() for c in ("string", "n"))
        order = np.argsort(found)
        return found[order], n[order].astype(np.float64)

    def tops(table: pa.Table) -> pa.Table:
        found, n = ordered(table)
        return pa.table(subtree(found, n, 2)[0])

    grouped = strings.select("string", "n", group)
    sums = grouped.groupBy("group").applyInArrow(
        tops, "context bigint, node bigint, zeros double, ones double, weighted double"
    )
    sums = sums.groupBy("context", "node").agg(*[F.sum(c).alias(c) for c in ("zeros", "ones", "weighted")])
    none, one = upper_levels(sums.collect())  # at most 256 x 255 rows

    def score(table: pa.Table) -> pa.Table:
        found, n = ordered(table)
        _, chance = subtree(found, n, 2)
        following, context, total = found & 255, found >> 8 & 255, 0.0
        for b in range(8):
            bit, node = following >> (7 - b) & 1, (1 << b) | following >> (8 - b)
            chance[b] = mixed(*one[:, context, node], bit, chance[b])
            chance[b] = mixed(*none[:, node], bit, chance[b])
            total = total + np.log10(np.where(np.isnan(chance[b]), 0.5, chance[b]))
        return pa.table({"string": found, "score": total})

    return grouped.groupBy("group").applyInArrow(score, "string bigint, score double")


RESULT = (
    "doc_id bigint, held_out boolean, n_tokens bigint, n_known bigint, base_score double, score double, bits_per_byte double"
)


def score_texts(docs: DataFrame, held_out: Column, block_bytes: int = 36 << 20) -> DataFrame:
    """Score every text with a model learned from the rows that are not ``held_out``.

    ``docs`` has ``doc_id`` and ``text``. Tokens are the lower-cased (A-Z) words
    and one end per text. Columns: ``doc_id``, ``held_out``, ``n_tokens``,
    ``n_known`` (tokens seen in training), ``train_tokens`` (all tokens seen in
    training), ``base_score`` (log10 probability by word counts with one added),
    ``score`` (log10 probability by this model) and ``bits_per_byte`` (its code
    length). NULL texts count as empty and have the end alone. With nothing to
    learn from, every binary decision has probability one half.
    """
    rows = docs.select("doc_id", F.coalesce(F.col("text"), F.lit("")).cast("binary").alias("text"), held_out.alias("held_out"))
    blocks = max(1, -(-(rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // block_bytes))
    rows = rows.withColumn("block", F.pmod(F.xxhash64("doc_id", "text"), F.lit(blocks)).cast("int"))

    def count(table: pa.Table) -> pa.Table:
        seen: Counter = Counter()
        held = table.column("held_out").to_pylist()
        strings, sums = np.empty(0, np.int64), np.empty(0, np.int64)
        for at, texts in chunks(table):
            for i, text in zip(at, texts, strict=True):
                tokens = text.split()
                tokens.append(END)
                if held[i]:
                    for word in tokens:
                        seen[word] += 0
                else:
                    seen.update(tokens)
            found, lengths = byte_strings(texts)
            learned = np.repeat([not held[i] for i in at], lengths)
            keys, n = np.unique(found[learned], return_counts=True)
            others = np.unique(found[~learned])
            strings, inverse = np.unique(np.concatenate([strings, keys, others]), return_inverse=True)
            sums = np.bincount(inverse, np.concatenate([sums, n, np.zeros(len(others))]), len(strings)).astype(np.int64)
        both = len(seen) + len(strings)
        return pa.table(
            {
                "block": np.full(both, table.column("block")[0].as_py(), np.int32),
                "word": pa.array([*seen, *[None] * len(strings)], pa.binary()),
                "string": pa.concat_arrays([pa.nulls(len(seen), pa.int64()), pa.array(strings, pa.int64())]),
                "n": np.concatenate([np.fromiter(seen.values(), np.int64, len(seen)), sums]),
            }
        )

    schema = "block int, word binary, string bigint, n bigint"
    in_blocks = stage(rows.groupBy("block").applyInArrow(count, schema), "block_counts")
    words = stage(in_blocks.where("word is not null").groupBy("word").agg(F.sum("n").alias("n")), "words")
    strings = stage(in_blocks.where("string is not null").groupBy("string").agg(F.sum("n").alias("n")), "strings")
    known = words.where("n > 0").agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n"), F.count("*").alias("v")).first()
    floor = known["n"] + known["v"] + 1
    none = F.lit(None)
    needed_words = in_blocks.where("word is not null").select("block", "word").join(words, "word")
    needed_strings = in_blocks.where("string is not null").select("block", "string").join(string_scores(strings), "string")
    needed = needed_words.select("block", "word", none.cast("bigint").alias("string"), F.col("n").cast("double").alias("value")).unionByName(
        needed_strings.select("block", none.cast("binary").alias("word"), "string", F.col("score").alias("value"))
    )

    def score(texts: pa.Table, found: pa.Table) -> pa.Table:
        is_word = found.column("word").is_valid()
        by_word, by_string = found.filter(is_word), found.filter(found.column("string").is_valid())
        place = {w: i for i, w in enumerate(by_word.column("word").to_pylist())}
        n = by_word.column("value").to_numpy()
        by_count = np.log10((n + 1) / floor)
        order = np.argsort(by_string.column("string").to_numpy())
        keys, scores = (by_string.column(c).to_numpy()[order] for c in ("string", "value"))
        find = finder(keys)
        docs_, held = texts.column("doc_id").to_pylist(), texts.column("held_out").to_pylist()
        out = []
        for at, spelt in chunks(texts, 1 << 20):
            codes, lengths = byte_strings(spelt)
            totals = np.add.reduceat(scores[find(codes)], np.cumsum(lengths) - lengths)
            for i, text, total, size in zip(at, spelt, totals.tolist(), lengths.tolist(), strict=True):
                tokens = text.split()
                tokens.append(END)
                of = np.fromiter(map(place.__getitem__, tokens), np.int64, len(tokens))
                known_here, base = int((n[of] > 0).sum()), float(by_count[of].sum())
                out.append((docs_[i], held[i], len(of), known_here, base, total, -total * math.log2(10) / size))
        names = [c.split()[0] for c in RESULT.split(", ")]
        kinds = [pa.int64(), pa.bool_(), pa.int64(), pa.int64(), pa.float64(), pa.float64(), pa.float64()]
        columns = list(zip(*out, strict=True)) or [()] * len(kinds)
        return pa.table([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names=names)

    result = rows.groupBy("block").cogroup(needed.groupBy("block")).applyInArrow(score, RESULT)
    return result.withColumn("train_tokens", F.lit(known["n"]).cast("bigint"))
