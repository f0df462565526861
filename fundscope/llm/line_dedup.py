"""Delete lines that repeat earlier text, found by winnowing over line hashes.

1. Every line is hashed. In every window of ``window`` lines the least hash is
   selected; windows are cut short at a text's ends, so its first and last line
   are always selected, and a line of ``long`` characters is a window of its
   own. Any repeated run of ``window`` lines, header, footer or long line
   therefore has a selected line.
2. Selected lines are joined with the first occurrence of the same line.
3. Each match is extended both ways over the unselected lines around it, as far
   as they are equal in both places.
4. A line's first occurrence may stand in other surroundings than the run that
   is repeated. Lines that occur more than twice are therefore also joined
   together with their neighbours, each such piece with its own first occurrence.
5. The matched runs are deleted, save in the place where they occur first.

All of it is Spark's own expressions. A line in very many texts is aggregated
before it is shuffled, and a match carries only the hashes of the lines
around it, so no task gathers all texts that share a line.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundscope.llm.common import stage


def selected(hashes: Column, long: Column, at: Column, window: int) -> Column:
    """Whether the line ``at`` (from 1) is the least of a window that holds it, or long."""
    starts = F.sequence(at - (window - 1), at)
    own = F.element_at(hashes, at)

    def least(start: Column) -> Column:
        first = F.greatest(start, F.lit(1))
        return F.array_min(F.slice(hashes, first, start + window - first))

    return F.element_at(long, at) | F.exists(starts, lambda s: least(s) == own)


def agreeing(one: Column, two: Column, most: int) -> Column:
    """How many leading elements of two short arrays are equal."""
    equal = F.lit(0)
    for n in range(most, 0, -1):
        same = (F.size(one) >= n) & (F.size(two) >= n) & (F.slice(one, 1, n) == F.slice(two, 1, n))
        equal = F.when(same & (equal < n), F.lit(n)).otherwise(equal)
    return equal


def delete_repeats(docs: DataFrame, window: int = 4, long: int = 40, least: int = 12) -> DataFrame:
    """``docs`` without repeated runs of lines: all columns, with ``text`` cleaned, and ``removed_lines``.

    Of equal lines the one in the smallest ``doc_id``, then nearest to the
    text's start, stays (NULL ids come first). Lines are compared without white
    space at their ends. A run is deleted if it has ``least`` characters;
    blank lines match nothing of their own and go only inside a run. Texts
    without repeats come back unchanged, NULL texts as NULL. Exactly repeated
    rows with one ``doc_id`` count as one text. A column of ``docs`` named
    ``removed_lines`` is replaced.
    """
    keep = [c for c in docs.columns if c != "removed_lines"]
    rows = docs.select(
        F.struct(*[F.col(f"`{c}`") for c in keep]).alias("row"),
        F.coalesce(F.col("doc_id").cast("bigint"), F.lit(-(1 << 63))).alias("doc"),
        F.xxhash64("text").alias("copy"),
    )
    blank = (1 << 63) - 1
    lines = rows.select("doc", "copy", F.split(F.col("row.text"), "\n").alias("lines")).where("lines is not null")
    trimmed = lines.select("doc", "copy", F.transform("lines", lambda x: F.btrim(x, F.lit(" \t\r\x0b\x0c"))).alias("lines"))
    hashed = trimmed.select(
        "doc",
        "copy",
        F.transform("lines", lambda x: F.when(x == "", F.lit(blank)).otherwise(F.xxhash64(x))).alias("hashes"),
        F.transform("lines", F.length).alias("sizes"),
    ).withColumn("long", F.transform("sizes", lambda n: n >= long))
    around = window - 1
    places = F.filter(
        F.sequence(F.lit(1), F.size("hashes")),
        lambda i: (F.element_at("hashes", i) != blank) & selected(F.col("hashes"), F.col("long"), i, window),
    )

    def before(values: str, i: Column) -> Column:
        first = F.greatest(i - around, F.lit(1))
        return F.reverse(F.slice(values, first, i - first))

    marks = hashed.select("doc", "copy", "hashes", "sizes", F.explode(places).alias("at")).select(
        F.element_at("hashes", F.col("at")).alias("hash"),
        F.element_at("sizes", F.col("at")).alias("size"),
        F.struct("doc", "at", "copy").alias("place"),
        before("hashes", F.col("at")).alias("left"),
        F.slice("hashes", F.col("at") + 1, F.lit(around)).alias("right"),
        before("sizes", F.col("at")).alias("left_sizes"),
        F.slice("sizes", F.col("at") + 1, F.lit(around)).alias("right_sizes"),
    )
    # First occurrences are stored, so that the joins with them can split the rows of a very common line.
    firsts = (
        marks.groupBy("hash")
        .agg(F.min(F.struct("place", "left", "right")).alias("first"), F.count("*").alias("n"))
        .where("n > 1")
    )
    matches = marks.join(stage(firsts, "firsts"), "hash").select(
        "hash",
        "n",
        "place",
        "size",
        "left",
        "right",
        "left_sizes",
        "right_sizes",
        (F.col("place") != F.col("first.place")).alias("later"),
        agreeing(F.col("left"), F.col("first.left"), around).alias("l"),
        agreeing(F.col("right"), F.col("first.right"), around).alias("r"),
    )
    matches = stage(matches, "matches")

    def total(sizes: str, n: Column) -> Column:
        return F.aggregate(F.slice(sizes, F.lit(1), n), F.lit(0), lambda a, b: a + b)

    def piece(l: int, r: int) -> Column:
        """The line with ``l`` lines before and ``r`` after it, if they exist, have the characters and aren't found in parts."""
        before, after = F.col("size") + total("left_sizes", F.lit(l)), F.col("size") + total("right_sizes", F.lit(r))
        fits = (F.size("left") >= l) & (F.size("right") >= r) & (before + after - F.col("size") >= least)
        if l and r:
            fits &= (before < least) | (after < least)
        key = F.xxhash64("hash", F.slice("left", 1, l), F.slice("right", 1, r), F.lit(l))
        return F.when(fits, F.struct(key.alias("key"), F.lit(l).alias("l"), F.lit(r).alias("r")))

    shapes = [(l, r) for l in range(window) for r in range(window) if l or r]
    pieces = matches.where("n > 2").select("place", F.explode(F.array_compact(F.array(*(piece(l, r) for l, r in shapes)))).alias("piece"))
    pieces = pieces.select("place", "piece.*")
    first_pieces = pieces.groupBy("key").agg(F.min("place").alias("first"), F.count("*").alias("n")).where("n > 1")
    again = pieces.join(stage(first_pieces, "first_pieces"), "key").where(F.col("place") != F.col("first")).select("place", "l", "r")

    enough = F.col("size") + total("left_sizes", F.col("l")) + total("right_sizes", F.col("r")) >= least
    runs = matches.where("later").where(enough).select("place", "l", "r").unionByName(again)
    repeated = runs.groupBy("place.doc", "place.copy").agg(
        F.array_distinct(F.flatten(F.collect_list(F.sequence(F.col("place.at") - F.col("l"), F.col("place.at") + F.col("r"))))).alias("gone")
    )
    split = F.split(F.col("row.text"), "\n")
    stay = F.array_except(F.sequence(F.lit(1), F.size("all")), "gone")
    cleaned = (
        rows.join(repeated, ["doc", "copy"], "left")
        .withColumn("all", F.when(F.col("gone").isNotNull(), split))
        .withColumn("text", F.when(F.col("gone").isNull(), F.col("row.text")).otherwise(
            F.array_join(F.transform(stay, lambda i: F.element_at("all", i)), "\n")
        ))
    )
    columns = [F.col("text") if c == "text" else F.col(f"row.`{c}`") for c in keep]
    return cleaned.select(*columns, F.coalesce(F.size("gone"), F.lit(0)).alias("removed_lines"))
