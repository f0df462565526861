"""Near-duplicate documents by a chosen-path similarity join on word shingles.

Documents with equal shingle sets are merged first. Every remaining document
has a signature of ``WIDTH`` minwise tokens: coordinate i is the least shingle
under the i-th hash function, so two documents agree in a coordinate with
probability equal to their Jaccard similarity. ``trees`` independent trees
send each document down a path of chosen coordinates:

* A node is a path and the documents that agree in all its tokens.
* A node of few documents is compared exhaustively.
* A larger node compares each of its documents with one representative, and
  branches: each document goes on to the child for its token at the coordinate
  that the node's path chooses.

Pairs whose signatures are too far apart for the threshold are left out, and
the others are confirmed on their complete shingle sets. First every document
is compared with its most similar smaller partner, which gives trees of links;
of the other pairs only those matter whose documents are in different trees.

A representative finds most links of a large node, but not all. Where a large
first node still holds several groups, all documents outside its largest group
are compared with the whole node, on signatures and then on complete sets, within
the task that holds them. Only links that join groups come back, so many similar
documents that aren't linked cost comparisons but no rows. A link is therefore
missed only if its documents share none of the searched nodes or their signatures
differ by far more than their sets.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StructType

from fundscope.llm.common import stage
from fundscope.llm.components import components, tree_roots

SHINGLE = 5
WIDTH = 64
#: So many ids of documents with a possible partner are broadcast at most; more are shuffled with the texts.
BROADCAST_IDS = 2_000_000
#: Documents of a large node that one task holds to compare others with.
BLOCK = 2048
#: Trees whose large nodes are searched exhaustively: a pair at a similarity of 0.75 shares none of them once in 4,000 times.
TREES_APART = 6
_random = np.random.default_rng(5)
FACTORS = _random.integers(0, 1 << 31, WIDTH, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
OFFSETS = _random.integers(0, 1 << 32, WIDTH, dtype=np.uint32)
PLACES = _random.integers(0, 1 << 63, SHINGLE, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


class WordHashes(dict):
    """Word -> 64-bit hash, filled on demand."""

    def __missing__(self, word: bytes) -> int:
        if len(self) > 200_000:
            self.clear()
        self[word] = found = xxhash.xxh3_64_intdigest(word)
        return found


_words = WordHashes()


def shingles(text: bytes | None) -> np.ndarray:
    """Distinct hashes of a text's runs of five lower-cased words, ascending; a shorter text is one run."""
    words = (text or b"").lower().split()
    if not words:
        return np.empty(0, np.uint64)
    codes = np.fromiter(map(_words.__getitem__, words), np.uint64, len(words))
    size = min(SHINGLE, len(codes))
    n, out = len(codes) - size + 1, np.uint64(size)
    for k in range(size):
        out = out + (codes[k : k + n] ^ codes[k : k + n] >> np.uint64(31)) * PLACES[k]
    return np.unique(out ^ out >> np.uint64(29))


def signature(found: np.ndarray) -> bytes:
    """The least value of a set under each of WIDTH hash functions, as bytes: the lowest one of each value first."""
    codes, least = (found >> np.uint64(32)).astype(np.uint32) ^ found.astype(np.uint32), None
    for start in range(0, len(codes), 4096):
        part = (codes[start : start + 4096, None] * FACTORS + OFFSETS).min(axis=0)
        least = part if least is None else np.minimum(least, part)
    return least.astype("<u4").view(np.uint8).reshape(WIDTH, 4).T.tobytes()


def describe(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``content`` (digest of the shingle set) and ``signature`` of every row."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            sizes, digests, signatures = [], [], []
            for text in rows.column(1):
                found = shingles(text.as_py())
                sizes.append(len(found))
                digests.append(hashlib.blake2b(found.tobytes(), digest_size=16).digest() if len(found) else None)
                signatures.append(signature(found) if len(found) else None)
            columns = [rows.column(0), pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()), pa.array(signatures, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_shingles", "content", "signature"])

    columns = docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("binary").alias("text"))
    return columns.mapInArrow(run, "doc_id bigint, n_shingles bigint, content binary, signature binary")


def token(place) -> F.Column:
    """The token of ``signature`` at coordinate ``place``."""
    return F.concat(*(F.substring("signature", place + (1 + i * WIDTH), F.lit(1)) for i in range(4)))


def next_paths(steps: int) -> F.Column:
    """The ``steps`` paths after ``path``: each chooses a coordinate, whose token leads to the next one."""

    def child(path: F.Column) -> F.Column:
        return F.xxhash64(path, token(F.pmod(F.xxhash64(path), F.lit(WIDTH)).cast("int")))

    paths = F.aggregate(
        F.sequence(F.lit(1), F.lit(steps)), F.array("path"), lambda p, _: F.concat(p, F.array(child(F.element_at(p, -1))))
    )
    return F.slice(paths, 2, steps)


def candidates(described: DataFrame, trees: int, small: int, levels: int) -> tuple[DataFrame, DataFrame]:
    """Distinct pairs (``a`` > ``b``) that share a small node, or a large one of which one is a representative.

    Also the documents of large first nodes: ``doc``, ``tree`` and ``path``.
    """
    roots = F.posexplode(F.transform(F.sequence(F.lit(0), F.lit(trees - 1)), lambda t: F.xxhash64(t, token(t))))
    rows = described.select("doc", roots.alias("tree", "path"))
    members, led = [], []
    for level in range(levels):
        # The smallest document is often the one that others were copied from. Every other level takes one that
        # differs from level to level, the last from node to node, so that a document far from the first meets others.
        drawn = F.xxhash64("doc", "path") if level == levels - 1 else F.xxhash64("doc", F.lit(level))
        head = (F.min_by("doc", drawn) if level % 2 else F.min("doc")).alias("head")
        # Stored, so that the join below deals both sides anew and can split the rows of a crowded path.
        nodes = stage(rows.groupBy("path").agg(F.count("*").alias("n"), head).where("n > 1"), "nodes")
        shared = stage(rows.join(nodes, "path"), "shared")
        crowded = shared.where(F.col("n") > small)
        members.append(shared.where(F.col("n") <= small).select("doc", "path"))
        led.append(crowded.select("doc", "head").where("doc != head"))
        if level == 0:
            first = crowded.select("doc", "tree", "path")
        if level == levels - 1 or crowded.isEmpty():
            break
        if level == 0:
            followed = crowded.select("doc", "path").join(described, "doc")
            crowded = stage(followed.select("doc", next_paths(levels - 1).alias("next")), "paths")
        rows = crowded.select("doc", F.element_at("next", 1).alias("path"), F.slice("next", 2, levels).alias("next"))
    met = reduce(DataFrame.unionByName, members).groupBy("path").agg(F.sort_array(F.collect_list("doc")).alias("d"))
    met = met.select(F.posexplode("d").alias("i", "a"), "d").select("a", F.explode(F.slice("d", 1, F.col("i"))).alias("b"))
    led = reduce(DataFrame.unionByName, led).select(F.greatest("doc", "head").alias("a"), F.least("doc", "head").alias("b"))
    return met.unionByName(led).distinct(), first


def alike(pairs: DataFrame, described: DataFrame, least: float) -> DataFrame:
    """Pairs whose signatures agree in a share of at least ``least``, with that share, by the lowest byte of each value."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            one, two = (np.frombuffer(b"".join(rows.column(c).to_pylist()), np.uint8).reshape(-1, WIDTH) for c in ("one", "two"))
            share = (one == two).mean(axis=1) if len(one) else np.empty(0)
            made = pa.RecordBatch.from_arrays([rows.column("a"), rows.column("b"), pa.array(share)], ["a", "b", "share"])
            yield made.filter(pa.array(share >= least))

    lowest = F.substring("signature", 1, WIDTH)
    one = described.select(F.col("doc").alias("a"), lowest.alias("one"))
    two = described.select(F.col("doc").alias("b"), lowest.alias("two"))
    joined = pairs.join(one, "a").join(two, "b").select("a", "b", "one", "two")
    return joined.mapInArrow(run, "a bigint, b bigint, share double")


class Groups(dict):
    """Groups that are joined one by one: each points at another until one points at itself."""

    def find(self, group: int) -> int:
        while (above := self.get(group, group)) != group:
            self[group] = group = self.get(above, above)
        return group


def shingle_sets(wanted: DataFrame, docs: DataFrame) -> DataFrame:
    """``doc`` and the complete shingle set, as bytes, of every document in ``wanted``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            found = [shingles(text.as_py()).tobytes() for text in rows.column("text")]
            yield pa.RecordBatch.from_arrays([rows.column("doc"), pa.array(found, pa.binary())], ["doc", "found"])

    return texts_of(wanted, docs).mapInArrow(run, "doc bigint, found binary")


def apart(first: DataFrame, groups: DataFrame, described: DataFrame, docs: DataFrame, percent: int, least: float) -> DataFrame:
    """Links in large first nodes between documents of different ``groups`` (``doc``, ``top``), enough to join the groups.

    Each document outside its node's largest group is compared with the whole
    node: on signatures first, then on complete sets, both within the task. Only
    links that join two groups come back, so a crowd of similar documents that
    aren't linked returns nothing.
    """

    def links(seek: dict, held: dict, tree: int, joined: Groups) -> Iterator[tuple[int, int]]:
        same = np.zeros((len(seek["doc"]), len(held["doc"])), np.uint8)
        for one, two in zip(seek["lowest"].T, held["lowest"].T, strict=True):
            same += one[:, None] == two
        met = np.zeros(same.shape, bool)
        for t in range(tree):
            met |= seek["tokens"][:, t, None] == held["tokens"][:, t]
        n, m = seek["n_shingles"][:, None], held["n_shingles"]
        maybe = (same >= least * WIDTH) & ~met & (seek["top"][:, None] != held["top"]) & (100 * np.minimum(n, m) >= percent * np.maximum(n, m))
        for i in np.flatnonzero(maybe.any(axis=1)):
            at = np.flatnonzero(maybe[i])
            own = np.frombuffer(seek["found"][i], np.uint64)
            sets = [np.frombuffer(held["found"][j], np.uint64) for j in at]
            flat = np.concatenate(sets)
            starts = np.cumsum([0, *map(len, sets[:-1])])
            places = np.minimum(np.searchsorted(own, flat), len(own) - 1)
            both = np.add.reduceat((own[places] == flat).astype(np.int64), starts)
            linked = at[100 * both >= percent * (len(own) + held["n_shingles"][at] - both)]
            _, one_each = np.unique(held["top"][linked], return_index=True)
            for j in linked[one_each]:
                mine, other = joined.find(int(seek["top"][i])), joined.find(int(held["top"][j]))
                if mine != other:
                    joined[mine] = other
                    yield int(seek["top"][i]), int(held["top"][j])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, held, joined = None, None, Groups()
        for rows in batches:
            if not rows.num_rows:
                continue
            columns = {c: rows.column(c).to_numpy(zero_copy_only=False) for c in rows.schema.names if c != "signature"}
            planes = np.frombuffer(b"".join(rows.column("signature").to_pylist()), np.uint8).reshape(-1, 4, WIDTH)
            columns["lowest"] = planes[:, 0]
            columns["tokens"] = np.ascontiguousarray(planes.transpose(0, 2, 1)).view("<u4")[:, :TREES_APART, 0]
            keys = np.stack([columns[c].astype(np.int64) for c in ("path", "block", "seeks")])
            cuts = [0, *(np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(axis=0)) + 1).tolist(), rows.num_rows]
            for start, end in zip(cuts, cuts[1:], strict=False):
                part = {c: v[start:end] for c, v in columns.items()}
                here = (part["path"][0], part["block"][0])
                if not part["seeks"][0]:  # a block's own documents come before those that seek partners in it
                    held = {c: np.concatenate([held[c], v]) for c, v in part.items()} if here == key else part
                    key, joined = here, joined if here == key else Groups()
                elif here == key:
                    for at in range(0, end - start, 256):
                        seek = {c: v[at : at + 256] for c, v in part.items()}
                        found = list(links(seek, held, int(part["tree"][0]), joined))
                        yield pa.RecordBatch.from_arrays([pa.array([f[k] for f in found], pa.int64()) for k in (0, 1)], ["a", "b"])

    known = stage(first.where(F.col("tree") < TREES_APART).join(groups, "doc"), "crowds")
    tops = known.groupBy("path", "top").agg(F.count("*").alias("n"))
    mixed = tops.groupBy("path").agg(F.sum("n").alias("n"), F.max_by("top", F.struct("n", "top")).alias("main"), F.count("*").alias("tops"))
    # Stored, so that the join can split the rows of a crowded path.
    rows = stage(
        known.join(stage(mixed.where("tops > 1").drop("tops"), "mixed"), "path").withColumn("outside", F.col("top") != F.col("main")), "outside"
    )
    sets = stage(shingle_sets(rows.select("doc").distinct(), docs), "crowd_sets")
    blocks = F.ceil(F.col("n") / BLOCK).cast("int")
    own = F.array(F.struct(F.pmod(F.xxhash64("doc"), blocks).cast("int").alias("block"), F.lit(False).alias("seeks")))
    all_blocks = F.transform(F.sequence(F.lit(0), blocks - 1), lambda b: F.struct(b.alias("block"), F.lit(True).alias("seeks")))
    dealt = (
        rows.join(described, "doc")
        .join(sets, "doc")
        .withColumn("to", F.explode(F.when(F.col("outside"), F.concat(own, all_blocks)).otherwise(own)))
        .select("path", "to.block", "to.seeks", "tree", "doc", "top", "n_shingles", "signature", "found")
        .repartition("path", "block")
        .sortWithinPartitions("path", "block", "seeks")
    )
    return dealt.mapInArrow(run, "a bigint, b bigint").distinct()


def ends_of(pairs: DataFrame) -> DataFrame:
    """The documents in ``pairs``, as ``doc``."""
    return pairs.select(F.explode(F.array("a", "b")).alias("doc")).distinct()


def texts_of(wanted: DataFrame, docs: DataFrame) -> DataFrame:
    """``doc`` and ``text`` of the documents in ``wanted``."""
    wanted = stage(wanted, "wanted")
    if wanted.count() <= BROADCAST_IDS:  # then the texts of all others needn't be shuffled
        wanted = F.broadcast(wanted)
    return stage(
        docs.select(F.col("doc_id").cast("bigint").alias("doc"), F.col("text").cast("binary").alias("text"))
        .join(wanted, "doc", "left_semi")
        .dropDuplicates(["doc"]),
        "texts",
    )


def confirm(pairs: DataFrame, texts: DataFrame, percent: int) -> DataFrame:
    """``pairs`` with ``linked``: whether the complete shingle sets have a Jaccard similarity of ``percent`` percent."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, of_last = None, None
        for rows in batches:
            linked = []
            for b, one, two in zip(rows.column("b").to_pylist(), rows.column("one"), rows.column("two"), strict=True):
                if b != last:  # rows mostly come sorted by b
                    last, of_last = b, shingles(two.as_py())
                found = shingles(one.as_py())
                both = len(np.intersect1d(found, of_last, assume_unique=True))
                linked.append(100 * both >= percent * (len(found) + len(of_last) - both))
            kept = [rows.column(c) for c in columns]
            yield pa.RecordBatch.from_arrays([*kept, pa.array(linked, pa.bool_())], [*columns, "linked"])

    columns = pairs.columns
    one = texts.select(F.col("doc").alias("a"), F.col("text").alias("one"))
    two = texts.select(F.col("doc").alias("b"), F.col("text").alias("two"))
    joined = pairs.join(one, "a").join(two, "b").select(*columns, "one", "two")
    return joined.mapInArrow(run, StructType(list(pairs.schema)).add("linked", BooleanType()))


def near_duplicates(
    docs: DataFrame, percent: int = 75, trees: int = 16, small: int = 16, levels: int = 6, least: float = 0.5
) -> DataFrame:
    """Every row of ``docs`` with the group of near copies it belongs to.

    ``docs`` has ``doc_id`` and ``text``. Two documents are linked if their sets
    of 5-word shingles have a Jaccard similarity of ``percent`` percent or more.
    Columns: ``doc_id``, ``n_shingles``, ``component_id`` (the smallest ``doc_id``
    reachable over links) and ``kept`` (whether that is the document itself).
    Texts without words, NULL ones included, are linked with nothing. Rows with
    a NULL ``doc_id`` are linked with nothing and kept; rows with equal ids count
    as one document. A pair at the threshold shares a root with probability
    1 - 0.25 ** trees.
    """
    rows = stage(describe(docs), "signatures")
    known = rows.where("doc_id is not null and content is not null")
    sets = known.groupBy("content").agg(F.min("doc_id").alias("doc"), F.first(F.struct("n_shingles", "signature")).alias("set"))
    described = stage(sets.groupBy("doc").agg(F.first("set").alias("set")).select("doc", "set.*"), "sets")
    met, first = candidates(described, trees, small, levels)
    pairs = stage(alike(met, described, least), "pairs")
    texts = texts_of(ends_of(pairs), docs)
    best = pairs.groupBy("a").agg(F.max_by("b", F.struct("share", -F.col("b"))).alias("b"))
    tried = confirm(best, texts, percent).select(
        F.col("a").alias("node"), F.when(F.col("linked"), F.col("b")).otherwise(F.col("a")).alias("root"), F.col("b").alias("tried")
    )
    roots = tree_roots(stage(tried, "tried"))
    open_pairs = (
        pairs.join(roots.select(F.col("node").alias("a"), F.col("root").alias("ra"), "tried"), "a")
        .where("b != tried")
        .join(roots.select(F.col("node").alias("b"), F.col("root").alias("rb")), "b", "left")
        .select("a", "b", "ra", F.coalesce("rb", "b").alias("rb"))
        .where("ra != rb")
    )
    joined = confirm(stage(open_pairs, "open_pairs"), texts, percent).where("linked")
    merged = components(joined.select(F.col("ra").alias("a"), F.col("rb").alias("b")))
    tops = described.select("doc").join(roots, F.col("doc") == roots["node"], "left").select("doc", F.coalesce("root", "doc").alias("top"))

    def regroup(groups: DataFrame, merged: DataFrame) -> DataFrame:
        joined = groups.join(merged, F.col("top") == merged["node"], "left")
        return stage(joined.select("doc", F.coalesce("root", "top").alias("top")), "groups")

    groups = regroup(tops, merged)
    joins = stage(apart(first, groups, described, docs, percent, least), "apart")
    if not joins.isEmpty():
        groups = regroup(groups, components(joins))
    grouped = known.groupBy("content").agg(F.min("doc_id").alias("doc")).join(groups, "doc").select("content", F.col("top").alias("root"))
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("root", "doc_id"))
    return rows.join(grouped, "content", "left").select(
        "doc_id",
        "n_shingles",
        component.alias("component_id"),
        F.coalesce(component == F.col("doc_id"), F.lit(True)).alias("kept"),
    )
