"""Repair the structure of conversations at the least cost, by parallel Viterbi passes.

A repaired conversation is empty, or an optional system turn and then pairs of a
user's and an assistant's turn. Each turn is kept, given the needed role or
deleted, and missing turns are inserted. The cheapest edits are a shortest path
through the turns: from the back, a cost vector holds the least cost of the rest
for each of four states (nothing yet, after a system, user or assistant turn).

A conversation may be too long for one task. It is cut into chunks, and a chunk
that isn't the last starts from a speculative vector. Vectors that differ only by
a constant lead to the same edits, and most differences vanish after a few turns.
Chunks whose start was wrong in more than a constant are run again from the
vector that the next chunk really has, until all agree. Each such pass corrects
runs of twice as many chunks, so that stubborn differences take few passes too.
The true vectors then guide the way forward: of equally cheap edits, the ones
whose letters (D, I, K, R) come first are chosen.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fundscope.llm.common import stage

FILLED = r"[^\x20\x09-\x0D]"
KEEP, REROLE, DELETE, INSERT, CUT_SHORT = 0, 1, 2, 5, 5
#: States: nothing yet, after a system turn, after a user's, after an assistant's. Those that may end, and the needed role.
ENDS = (0, 3)
NEXT = {0: 2, 1: 2, 2: 3, 3: 2}
ROLE = {2: "user", 3: "assistant"}
#: What a turn leads to when it is kept, by state and its role's first letter.
KEPT = {(0, "s"): 1, (0, "u"): 2, (1, "u"): 2, (3, "u"): 2, (2, "a"): 3}
#: The speculative vector.
GUESS = (0, 0, 0, 0)


def settled(costs: list[float]) -> tuple[int, ...]:
    """A cost vector with inserted turns considered, less its least element."""
    for _ in range(2):
        costs = [min(c, INSERT + costs[NEXT[s]]) for s, c in enumerate(costs)]
    return tuple(int(c - min(costs)) for c in costs)


END = settled([0 if s in ENDS else 1e9 for s in range(4)])


def options(code: str, state: int) -> list[tuple[str, int, int]]:
    """The edits of one turn, in alphabetical order: letter, cost and the state that follows.

    ``code`` is the first letter of the turn's role, in upper case if its text is
    cut short, or ``-`` if it must go.
    """
    found = [("D", DELETE, state)]
    if code != "-":
        extra, kept = CUT_SHORT if code.isupper() or code == "!" else 0, KEPT.get((state, code.lower()))
        found += [("K", KEEP + extra, kept)] if kept else []
        found += [("R", REROLE + extra, NEXT[state])]
    return found


class Before(dict):
    """(turn's code, vector after it) -> vector before it, filled on demand."""

    def __missing__(self, key: tuple[str, tuple]) -> tuple[int, ...]:
        code, after = key
        self[key] = found = settled([min(cost + after[to] for _, cost, to in options(code, s)) for s in range(4)])
        return found


class Moves(dict):
    """(turn's code, vector after it, state) -> letters of the inserted turns and the turn's edit, and the next state."""

    def __missing__(self, key: tuple[str, tuple, int]) -> tuple[str, int]:
        code, after, state = key

        def best(s: int) -> int:
            return min(cost + after[to] for _, cost, to in options(code, s))

        least = [best(s) for s in range(4)]
        for _ in range(2):
            least = [min(c, INSERT + least[NEXT[s]]) for s, c in enumerate(least)]
        letters, at = "", state
        while True:
            edits = {letter: to for letter, cost, to in options(code, at) if cost + after[to] == least[at]}
            if "D" not in edits and INSERT + least[NEXT[at]] == least[at]:
                letters, at = letters + "I", NEXT[at]
                continue
            letter = min(edits)
            self[key] = found = letters + letter, edits[letter]
            return found


before, moves = Before(), Moves()


def head(codes: str, tail: tuple[int, ...]) -> tuple[int, ...]:
    """The vector before a chunk, given the one after it."""
    for code in reversed(codes):
        tail = before[code, tail]
    return tail


def trace(codes: str, tail: tuple[int, ...], state: int) -> tuple[list[str], int]:
    """The edits of each turn of a chunk and the state after it."""
    vectors = [tail]
    for code in reversed(codes[1:]):
        vectors.append(before[code, vectors[-1]])
    letters = []
    for code, after in zip(codes, reversed(vectors), strict=True):
        edit, state = moves[code, after, state]
        letters.append(edit)
    return letters, state


def mark_faults(turns: DataFrame) -> DataFrame:
    """The turns without their texts: one row per distinct turn of a conversation, with its faults and how often it occurs.

    ``at`` is the turn's number (the least integer for NULL), ``text_key`` a hash
    of the text. A turn is ``blank``, else ``again`` if an earlier one has its role
    and text, else ``cut`` if the text doesn't end a sentence.
    """
    text = F.coalesce("text", F.lit(""))
    last = F.regexp_extract(text, FILLED + r"(?=[\x20\x09-\x0D]*\z)", 0)
    keys = ["conv_id", "at", "role", "text_key"]
    lines = turns.select(
        "conv_id",
        F.coalesce(F.col("turn").cast("bigint"), F.lit(-(1 << 63))).alias("at"),
        F.coalesce("role", F.lit(" ")).alias("role"),
        F.xxhash64(text).alias("text_key"),
        last.alias("last"),
    )
    lines = lines.groupBy(*keys).agg(F.first("last").alias("last"), F.count("*").alias("copies"))
    lines = stage(lines, "lines")
    firsts = lines.groupBy("conv_id", "role", "text_key").agg(F.min("at").alias("first"), F.count("*").alias("n")).where("n > 1")
    firsts = stage(firsts.drop("n").withColumnsRenamed({"conv_id": "_conv", "role": "_role", "text_key": "_key"}), "firsts")
    same = F.col("conv_id").eqNullSafe(F.col("_conv")) & (F.col("role") == F.col("_role")) & (F.col("text_key") == F.col("_key"))
    blank, again = F.col("last") == "", F.coalesce(F.col("first") < F.col("at"), F.lit(False))
    return lines.join(firsts, same, "left").select(
        *keys, "copies", blank.alias("blank"), (~blank & again).alias("again"), (~blank & ~again & ~F.col("last").rlike("[.!?]")).alias("cut")
    )


def chunks_of(marked: DataFrame, size: int) -> DataFrame:
    """The turns in order, as chunks of up to ``size`` neighbouring turns of one conversation.

    ``codes`` has one character a turn, ``illegal`` counts neighbours within the
    chunk whose roles don't follow each other, ``first`` and ``last`` are the
    initials at its ends.
    """
    initial = F.substring("role", 1, 1)
    known = F.when(initial.isin("s", "u", "a"), initial)
    code = F.when(F.col("blank") | F.col("again"), "-").when(F.col("cut"), F.coalesce(F.upper(known), F.lit("!"))).otherwise(F.coalesce(known, F.lit("?")))
    ordered = marked.select("conv_id", "at", "role", "text_key", "copies", code.alias("code"), initial.alias("initial"))
    kind = dict(marked.dtypes)["conv_id"]
    schema = (
        f"conv_id {kind}, chunk bigint, codes string, illegal bigint, first string, last string, "
        "at array<bigint>, role array<string>, text_key array<bigint>, copies array<bigint>"
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, held = TaskContext.get().partitionId() << 32, []

        def chunk() -> pa.RecordBatch:
            nonlocal number
            number += 1
            conv, at, role, key, copies, codes, initials = zip(*held, strict=True)
            illegal = sum(n - 1 for n in copies) + sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:], strict=False))
            row = [conv[0], number, "".join(codes), illegal, initials[0], initials[-1], at, role, key, copies]
            names = [f.split()[0] for f in schema.split(", ")]
            return pa.RecordBatch.from_pylist([dict(zip(names, row, strict=True))], schema=arrow)

        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if held and (row[0] != held[0][0] or len(held) == size):
                    yield chunk()
                    held = []
                held.append(row)
        if held:
            yield chunk()

    arrow = to_arrow_schema(StructType.fromDDL(schema))
    order = ["conv_id", "at", "role", "text_key"]
    return ordered.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(run, schema)


def true_tails(chunks: DataFrame) -> DataFrame:
    """``chunk``, its vector ``tail`` and the state ``entry`` before it, for the chunks of conversations with several.

    ``chunks`` has ``conv_id``, ``chunk``, ``place`` (from 0), ``n`` and ``codes``.
    """
    types = dict(chunks.dtypes)
    schema = f"conv_id {types['conv_id']}, chunk bigint, place int, n bigint, codes string, tail array<int>, head array<int>"

    def correct(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("place", ascending=False)
        made, after = [], None
        for row in rows.itertuples(index=False):
            real = after or tuple(row.real)
            if row.tail is None or tuple(row.tail) != real:
                made.append((real, head(row.codes, real)))
            else:
                made.append((real, tuple(row.head)))
            after = made[-1][1]
        rows["tail"], rows["head"] = [list(t) for t, _ in made], [list(h) for _, h in made]
        return rows[["conv_id", "chunk", "place", "n", "codes", "tail", "head"]]

    start = F.when(F.col("place") == F.col("n") - 1, F.array(*map(F.lit, END))).otherwise(F.array(*map(F.lit, GUESS)))
    nothing = F.lit(None).cast("array<int>")
    state = chunks.withColumns({"tail": nothing, "head": nothing, "real": start})
    span = 1
    while True:
        state = stage(state.groupBy("conv_id", F.floor(F.col("place") / span).alias("span")).applyInPandas(correct, schema), "vectors")
        following = state.select(F.col("conv_id").alias("_conv"), (F.col("place") - 1).alias("_place"), F.col("head").alias("real"))
        same = F.col("conv_id").eqNullSafe(F.col("_conv")) & (F.col("place") == F.col("_place"))
        state = state.join(following, same, "left").drop("_conv", "_place").withColumn("real", F.coalesce("real", "tail"))
        if state.where("real != tail").isEmpty():
            break
        span *= 2

    def exits(codes: pd.Series, tail: pd.Series) -> pd.Series:
        return pd.Series([[trace(c, tuple(t), s)[1] for s in range(4)] for c, t in zip(codes, tail, strict=True)])

    ends = state.select("conv_id", "chunk", "place", "tail", F.pandas_udf(exits, "array<int>")("codes", "tail").alias("exits"))

    def enter(rows: pd.DataFrame) -> pd.DataFrame:
        rows, entry, at = rows.sort_values("place"), [], 0
        for out in rows["exits"]:  # four small numbers a chunk
            entry.append(at)
            at = int(out[at])
        return rows.assign(entry=entry)[["chunk", "tail", "entry"]]

    return ends.groupBy("conv_id").applyInPandas(enter, "chunk bigint, tail array<int>, entry int")


def repair(turns: DataFrame, chunk: int = 8192) -> tuple[DataFrame, DataFrame]:
    """The repaired turns of all conversations, and a report with one row per conversation.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``. Turns are taken by
    number, NULL first, then by role; a NULL role is a space, which fits nowhere, and
    a NULL text is blank. Blank and repeated turns are deleted. A kept turn whose
    text is cut short costs as much as an inserted one. Rows with a NULL
    ``conv_id`` are one conversation. ``chunk`` is the greatest number of turns that
    a task handles as one piece; it changes no result.

    Repaired turns: ``conv_id``, ``chunk`` and ``place`` (their order), ``role``,
    ``text``. Report: ``conv_id``, ``gaps`` (missing turn numbers), ``blank``,
    ``duplicate``, ``truncated``, ``illegal`` (neighbours whose roles don't follow
    each other), ``cost`` and ``audit`` (the edits' letters in order).
    """
    marked = stage(mark_faults(turns), "marked")
    chunks = stage(chunks_of(marked, chunk), "chunks")
    by_conversation = Window.partitionBy("conv_id")
    placed = chunks.select("conv_id", "chunk", "codes").withColumns(
        {"n": F.count("*").over(by_conversation), "place": F.row_number().over(by_conversation.orderBy("chunk")) - 1}
    )
    tails = stage(true_tails(placed.where("n > 1")), "tails").withColumnRenamed("chunk", "_chunk")
    ends = F.array(*map(F.lit, END))
    guided = chunks.join(tails, F.col("chunk") == F.col("_chunk"), "left").select(
        *chunks.columns, F.coalesce("tail", ends).alias("tail"), F.coalesce("entry", F.lit(0)).alias("entry"),
    )
    last = chunks.groupBy("conv_id").agg(F.max("chunk").alias("chunk")).select(F.col("chunk").alias("_chunk"), F.lit(True).alias("is_last"))
    guided = guided.join(last, F.col("chunk") == F.col("_chunk"), "left")
    fields = "array<struct<place:int,at:bigint,role:string,text_key:bigint,new_role:string>>"

    def edit(codes, tail, entry, is_last, at, role, text_key, copies):
        audits, costs, kept = [], [], []
        for c, t, state, final, *columns in zip(codes, tail, entry, is_last, at, role, text_key, copies, strict=True):
            letters, _ = trace(c, tuple(t), state)
            audit, cost, rows = [], 0, []
            for code, edits, number, own, key, n in zip(c, letters, *columns, strict=True):
                for letter in edits:
                    if letter == "D":
                        cost += DELETE
                        continue
                    state = KEPT[state, own[:1]] if letter == "K" else NEXT[state]
                    cost += {"I": INSERT, "K": KEEP, "R": REROLE}[letter]
                    if letter == "I":
                        rows.append((len(rows), None, None, None, ROLE[state]))
                    else:
                        cost += CUT_SHORT if code.isupper() or code == "!" else 0
                        rows.append((len(rows), number, own, key, own if letter == "K" else ROLE[state]))
                audit.append(edits + "D" * (n - 1))
                cost += DELETE * (n - 1)
            while final is True and state not in ENDS:
                state = NEXT[state]
                audit.append("I")
                cost += INSERT
                rows.append((len(rows), None, None, None, ROLE[state]))
            audits.append("".join(audit))
            costs.append(cost)
            kept.append([dict(zip(("place", "at", "role", "text_key", "new_role"), r, strict=True)) for r in rows])
        return pd.DataFrame({"audit": audits, "cost": costs, "kept": kept})

    def run(parts: Iterator[tuple[pd.Series, ...]]) -> Iterator[pd.DataFrame]:
        for part in parts:
            yield edit(*part)

    edits = F.pandas_udf(run, f"audit string, cost bigint, kept {fields}")
    edited = stage(
        guided.select("conv_id", "chunk", "illegal", "first", "last", edits("codes", "tail", "entry", "is_last", "at", "role", "text_key", "copies").alias("e"))
        .select("conv_id", "chunk", "illegal", "first", "last", "e.*"),
        "edited",
    )

    before_it = F.lag("last").over(by_conversation.orderBy("chunk"))
    across = F.when(before_it.isNotNull() & ~F.concat(before_it, "first").isin("su", "ua", "au"), 1).otherwise(0)
    audits = edited.select("conv_id", "chunk", "audit", "cost", (F.col("illegal") + across).alias("illegal")).groupBy("conv_id").agg(
        F.sum("illegal").alias("illegal"),
        F.sum("cost").alias("cost"),
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("chunk", "audit"))), lambda c: c["audit"]), "").alias("audit"),
    )
    number = F.when(F.col("at") > -(1 << 63), F.col("at"))
    counts = marked.groupBy("conv_id", "at").agg(
        F.sum(F.when(F.col("blank"), F.col("copies")).otherwise(0)).alias("blank"),
        F.sum(F.when(F.col("again"), F.col("copies")).when(~F.col("blank"), F.col("copies") - 1).otherwise(0)).alias("duplicate"),
        F.count_if("cut").alias("truncated"),
    )
    counts = counts.groupBy("conv_id").agg(
        F.coalesce(F.max(number) - F.min(number) + 1 - F.count(number), F.lit(0)).alias("gaps"),
        *(F.sum(c).alias(c) for c in ("blank", "duplicate", "truncated")),
    )
    report = counts.join(audits.withColumnRenamed("conv_id", "_conv"), F.col("conv_id").eqNullSafe(F.col("_conv")))
    report = report.select("conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit")

    rows = edited.select("conv_id", "chunk", F.explode("kept").alias("k")).select("conv_id", "chunk", "k.*")
    texts = turns.select(
        F.col("conv_id").alias("_conv"),
        F.coalesce(F.col("turn").cast("bigint"), F.lit(-(1 << 63))).alias("_at"),
        F.coalesce("role", F.lit(" ")).alias("_role"),
        F.xxhash64(F.coalesce("text", F.lit(""))).alias("_key"),
        "text",
    ).dropDuplicates(["_conv", "_at", "_role", "_key"])
    same = F.col("conv_id").eqNullSafe(F.col("_conv"))
    for column, other in (("at", "_at"), ("role", "_role"), ("text_key", "_key")):
        same &= F.col(column) == F.col(other)
    kept = rows.where("at is not null").join(texts, same).select("conv_id", "chunk", "place", F.col("new_role").alias("role"), "text")
    inserted = rows.where("at is null").select("conv_id", "chunk", "place", F.col("new_role").alias("role"), F.lit("").alias("text"))
    return kept.unionByName(inserted), report


def digests(repaired: DataFrame) -> DataFrame:
    """``conv_id`` and the SHA-256 of its ``role:text`` lines, read as a stream so that a long conversation needs no memory."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conv, digest = None, None
        for batch in batches:
            done = []
            for here, role, text in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "role", "text")), strict=True):
                if digest is None or here != conv:
                    done += [(conv, digest.hexdigest())] if digest else []
                    conv, digest = here, hashlib.sha256()
                else:
                    digest.update(b"\n")
                digest.update(f"{role}:{text}".encode())
            yield made(done, batch.schema.field("conv_id").type)
            kind = batch.schema.field("conv_id").type
        if digest:
            yield made([(conv, digest.hexdigest())], kind)

    def made(done: list[tuple], kind: pa.DataType) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([c for c, _ in done], kind), pa.array([d for _, d in done], pa.string())], ["conv_id", "sha256"])

    ordered = repaired.repartition("conv_id").sortWithinPartitions("conv_id", "chunk", "place")
    return ordered.mapInArrow(run, f"conv_id {dict(repaired.dtypes)['conv_id']}, sha256 string")
