"""Find benchmark passages in documents by winnowing over word hashes.

Of every ``window`` consecutive words, the run of about half as many words with
the least hash is selected, in documents and in benchmark items alike. Equal
windows have equal selected runs, so every shared passage of ``window`` words is
found by a join on selected runs. Each match is then extended both ways, word by
word, and counts if it reaches the length of a window. An item of fewer words is
one window of its own length; such lengths are searched in the same way.

All of it is Spark's own expressions. Documents first meet only the distinct
hashes of the benchmark's runs. What is left is kept by document, so that the
words around a match are looked up where the text is and never shuffled for texts
without a match. Passages that many items share are merged before they are joined.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundscope.llm.common import LOWER, stage

#: Words are runs of letters and digits; everything beyond ASCII belongs to a word.
BREAK = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: The same before upper-case letters are turned into lower case.
BREAK_ANY_CASE = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def word_hashes(text: str) -> Column:
    """A hash of each lower-cased word, in order; none for NULL."""
    words = F.split(F.translate(F.coalesce(F.col(text), F.lit("")), *LOWER), BREAK)
    return F.transform(F.filter(words, lambda w: w != ""), lambda w: F.xxhash64(w))


def run_length(window: int) -> int:
    """How many words a selected run has."""
    return (window + 1) // 2


def run_hashes(hashes: Column, window: int) -> Column:
    """A hash of every run, by its first word's place; of an array with fewer words the result has no meaning."""
    words = run_length(window)
    places = F.sequence(F.lit(0), F.size(hashes) - words)
    return F.transform(places, lambda i: F.xxhash64(F.lit(window), *(F.get(hashes, i + k) for k in range(words))))


def least_runs(runs: Column, window: int) -> Column:
    """The least hash of every window."""
    span = window - run_length(window) + 1
    if span == 1:
        return runs
    places = F.sequence(F.lit(0), F.size(runs) - span)
    return F.transform(places, lambda i: F.least(*(F.get(runs, i + k) for k in range(span))))


def selected_hashes(hashes: str, window: int) -> Column:
    """The distinct hashes of the selected runs of an array of word hashes; none if it is shorter than ``window``."""
    # An array of one element carries a result into the next expression, which uses it many times.
    runs = F.array(run_hashes(F.col(hashes), window))
    least = F.array_distinct(F.flatten(F.transform(runs, lambda r: least_runs(r, window))))
    return F.when(F.size(hashes) >= window, least).otherwise(F.array().cast("array<bigint>"))


def selected_runs(hashes: str, window: int) -> Column:
    """``at`` (from 0) and ``hash`` of the selected runs: those that are the least of a window that holds them."""
    span = window - run_length(window) + 1

    def places(runs: Column) -> Column:
        marks = F.transform(runs, lambda h, i: F.struct(i.alias("at"), h.alias("hash")))

        def chosen(least: Column) -> Column:
            # The greatest least hash of the windows around a run is its own.
            return F.filter(marks, lambda m: m["hash"] == F.greatest(F.lit(-(1 << 63)), *(F.get(least, m["at"] - k) for k in range(span))))

        return F.flatten(F.transform(F.array(least_runs(runs, window)), chosen))

    runs = F.filter(F.array(F.col(hashes)), lambda h: F.size(h) >= window)
    return F.flatten(F.transform(F.transform(runs, lambda h: run_hashes(h, window)), places))


def around(hashes: str, at: Column, window: int) -> tuple[Column, Column]:
    """The words before a run, nearest first, and those after it, as far as a window can reach."""
    words = run_length(window)
    most = window - words
    left = F.reverse(F.slice(hashes, F.greatest(at + 1 - most, F.lit(1)), F.least(at, F.lit(most))))
    return left, F.slice(hashes, at + 1 + words, F.lit(most))


def agreeing(one: Column, two: Column, most: int) -> Column:
    """How many leading elements of two arrays of up to ``most`` elements are equal."""
    equal = F.lit(most)
    for k in range(most - 1, -1, -1):
        equal = F.when(F.get(one, F.lit(k)) == F.get(two, F.lit(k)), equal).otherwise(k)
    return equal


def find_passages(docs: DataFrame, items: DataFrame, window: int = 10) -> DataFrame:
    """Which words of each document stand in a passage of ``window`` words that a benchmark item has too.

    ``docs`` has ``doc_id`` and ``text``, ``items`` has ``item_id`` and ``text``.
    Returns one row per row of ``docs``: ``doc_id``, ``n_words``, ``hits`` (places
    of such words, from 0, ascending) and ``items`` (ids as text, sorted). NULL and
    empty texts have no words and match nothing. Items with equal ids count as one,
    and a NULL id is an empty text. Repeated documents get equal rows.
    """
    known = stage(
        items.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item"), word_hashes("text").alias("words"))
        .where(F.size("words") > 0)
        .withColumn("window", F.least(F.size("words"), F.lit(window))),
        "items",
    )
    windows = sorted(r["window"] for r in known.select("window").distinct().collect())  # ``window`` numbers at most
    texts = docs.select(F.xxhash64("doc_id", "text").alias("copy"), F.col("doc_id").alias("doc"), "text")
    n_words = F.size(F.filter(F.split(F.coalesce("text", F.lit("")), BREAK_ANY_CASE), lambda w: w != "")).cast("bigint").alias("n_words")
    nothing = F.array().cast("array<int>"), F.array().cast("array<string>")
    if not windows:
        return docs.select("doc_id", n_words, nothing[0].alias("hits"), nothing[1].alias("items"))

    def runs_of(rows: DataFrame, keep: list[str], size: int) -> DataFrame:
        return rows.select(*keep, F.lit(size).alias("window"), F.explode(selected_runs("words", size)).alias("run"))

    parts = []
    for size in windows:
        runs = runs_of(known.where(F.col("window") == size), ["item", "words"], size)
        left, right = around("words", F.col("run.at"), size)
        parts.append(runs.select(F.col("run.hash").alias("hash"), left.alias("item_left"), right.alias("item_right"), "item"))
    passages = reduce(DataFrame.unionByName, parts).groupBy("hash", "item_left", "item_right")
    passages = stage(passages.agg(F.collect_set("item").alias("items")), "passages")

    hashed = texts.select("doc", "copy", word_hashes("text").alias("words"))
    selected = F.explode(F.concat(*(selected_hashes("words", size) for size in windows))).alias("hash")
    hashes = stage(passages.select("hash").distinct(), "hashes")  # stored, so that Spark knows its size when it plans the join
    met = hashed.select("doc", "copy", selected).join(hashes, "hash", "left_semi")
    met = stage(met.groupBy("doc", "copy").agg(F.collect_set("hash").alias("met")), "met")

    def marks_of(size: int) -> Column:
        """The document's selected runs that the benchmark has too."""
        runs = F.filter(selected_runs("words", size), lambda r: F.array_contains("met", r["hash"]))
        return F.transform(runs, lambda r: F.struct(F.lit(size).alias("window"), r["at"].alias("at"), r["hash"].alias("hash")))

    same = F.col("doc").eqNullSafe(F.col("_doc")) & (F.col("copy") == F.col("_copy"))
    suspects = texts.join(met.withColumnsRenamed({"doc": "_doc", "copy": "_copy"}), same).dropDuplicates(["doc", "copy"])
    suspects = suspects.select("doc", "copy", word_hashes("text").alias("words"), "met")
    suspects = suspects.withColumn("marks", F.concat(*map(marks_of, windows)))

    def with_words(mark: Column) -> Column:
        cases = [around("words", mark["at"], size) for size in windows]
        left, right = cases[0]
        for size, (l, r) in list(zip(windows, cases, strict=True))[1:]:
            here = mark["window"] == size
            left, right = F.when(here, l).otherwise(left), F.when(here, r).otherwise(right)
        return F.struct(mark["hash"].alias("hash"), mark["at"].alias("at"), mark["window"].alias("window"), left.alias("left"), right.alias("right"))

    found = suspects.select("doc", "copy", F.explode(F.transform("marks", with_words)).alias("m")).select("doc", "copy", "m.*")
    most = max(size - run_length(size) for size in windows)
    words = F.floor((F.col("window") + 1) / 2).cast("int")
    spans = (
        found.join(passages, "hash")
        .select(
            "doc", "copy", "at", "window", "items", words.alias("run"),
            agreeing(F.col("left"), F.col("item_left"), most).alias("l"),
            agreeing(F.col("right"), F.col("item_right"), most).alias("r"),
        )
        .where("l + run + r >= window")
    )
    results = spans.groupBy("doc", "copy").agg(
        F.array_sort(F.array_distinct(F.flatten(F.collect_set(F.sequence(F.col("at") - F.col("l"), F.col("at") + F.col("run") + F.col("r") - 1))))).alias("hits"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items"),
    )
    results = stage(results, "contaminated").withColumnsRenamed({"doc": "_doc", "copy": "_copy"})
    counts = texts.select("doc", "copy", n_words)
    return counts.join(results, same, "left").select(
        F.col("doc").alias("doc_id"), "n_words", F.coalesce("hits", nothing[0]).alias("hits"), F.coalesce("items", nothing[1]).alias("items")
    )
