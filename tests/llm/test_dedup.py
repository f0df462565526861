"""Exact, near and line deduplication against brute force."""

import random
import re
from collections import Counter

import numpy as np

from fundscope.llm import components, exact_dedup, line_dedup, near_dup
from tests.llm.texts import corpus, empty, words


def test_exact_copies_match_grouping_by_whole_text(spark):
    docs = corpus(spark)
    rows = [(r.doc_id, re.sub(r"[\x20\x09-\x0D]", "", r.text or ""), len(r.text or "")) for r in docs.collect()]
    best = {}
    for doc, text, n in rows:
        best[text] = min(best.get(text, (1,)), (-n, doc is None, doc or 0))
    sizes = Counter(t for _, t, _ in rows)
    want = Counter((d, None if best[t][1] else best[t][2], sizes[t]) for d, t, _ in rows)
    assert Counter((r.doc_id, r.keep_id, r.group_size) for r in exact_dedup.mark_copies(docs).collect()) == want
    assert exact_dedup.mark_copies(empty(spark)).count() == 0


def test_grace_partitions_until_tables_fit():
    import hashlib

    texts = [bytes([65 + i % 26]) * (i % 97) for i in range(3000)]
    records = iter((hashlib.sha256(t).digest(), t, (-len(t), False, i), 1) for i, t in enumerate(texts))
    found = {e[1]: (e[2][2], e[3]) for e in exact_dedup.grace(records, budget=20_000)}
    counts = Counter(texts)
    assert found == {t: (texts.index(t), n) for t, n in counts.items()}


def test_near_copies_match_all_pairs(spark):
    # Made-up near copies: the same text with a few words replaced.
    base = words(99, 300).split()
    edited = [" ".join(f"new{k}" if i % 100 == k else w for i, w in enumerate(base)) for k in range(30)]
    docs = corpus(spark, edited)
    rows = [(r.doc_id, near_dup.shingles(r.text and r.text.encode())) for r in docs.dropDuplicates().collect() if r.doc_id is not None]
    root = {i: i for i, _ in rows}
    for a, x in rows:
        for b, y in rows:
            both = len(np.intersect1d(x, y))
            if a < b and both and 100 * both >= 75 * (len(x) + len(y) - both):
                low, high = sorted((root[a], root[b]))
                root = {k: low if v == high else v for k, v in root.items()}
    found = near_dup.near_duplicates(docs, small=4).collect()
    assert {r.doc_id: r.component_id for r in found if r.doc_id is not None} == root
    assert {r.doc_id: r.n_shingles for r in found if r.doc_id is not None} == {i: len(s) for i, s in rows}
    assert len(found) == docs.count() and all(r.kept == (r.doc_id == r.component_id) for r in found)
    assert near_dup.near_duplicates(empty(spark)).count() == 0


def test_large_family_without_its_original_is_one_group(spark):
    # Made-up siblings: each replaces a few words of a text that is not among them.
    rng, base, n = np.random.default_rng(3), [f"word{i}" for i in range(150)], 2500
    texts = []
    for k in range(n):
        changed = set(rng.choice(150, rng.integers(2, 6), replace=False).tolist())
        texts.append(" ".join(f"new{k}x{i}" if i in changed else w for i, w in enumerate(base)))
    common = near_dup.shingles(" ".join(base).encode())
    sets = [near_dup.shingles(t.encode()) for t in texts]
    held = np.array([np.isin(common, s) for s in sets], np.float32)
    both, sizes = held @ held.T, np.array([len(s) for s in sets])
    linked = 100 * both >= 75 * (sizes[:, None] + sizes - both)
    linked |= np.eye(n, dtype=bool)
    root = np.arange(n)
    while (least := np.where(linked, root, n).min(axis=1)).tolist() != root.tolist():
        root = least
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    found = {r.doc_id: r.component_id for r in near_dup.near_duplicates(docs).collect()}
    assert found == dict(enumerate(root.tolist()))


def test_crowd_of_similar_but_unlinked_texts_gives_no_rows(spark):
    # Made-up siblings: each replaces five of 150 words, so that any two share 0.5 to 0.7 of their shingles.
    rng, base = np.random.default_rng(5), [f"word{i}" for i in range(150)]
    texts = []
    for k in range(400):
        changed = set((np.arange(5) * 30 + rng.integers(0, 30, 5)).tolist())
        texts.append(" ".join(f"new{k}x{i}" if i in changed else w for i, w in enumerate(base)))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    rows = near_dup.describe(docs).withColumnRenamed("doc_id", "doc").cache()
    _, crowd = near_dup.candidates(rows, 6, 16, 2)
    alone = rows.selectExpr("doc", "doc AS top")
    assert crowd.count() > 1000
    links = near_dup.apart(crowd, alone, rows, docs, 75, 0.5).collect()
    sets = [near_dup.shingles(t.encode()) for t in texts]
    pairs = [(a, b) for a in range(400) for b in range(a) if 100 * len(np.intersect1d(sets[a], sets[b])) >= 75 * len(np.union1d(sets[a], sets[b]))]
    assert len(links) <= 6 * len(pairs)
    assert all(tuple(sorted(x, reverse=True)) in pairs for x in links)


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(10, 40)] + [(100, i) for i in range(101, 160)] + [(7, 7)]
    found = {r.node: r.root for r in components.components(spark.createDataFrame(links, "a bigint, b bigint")).collect()}
    assert found == {i: 10 for i in range(10, 41)} | {i: 100 for i in range(100, 160)}


def test_long_lines_stay_where_they_first_stand(spark):
    draw = random.Random(5)
    pool = [f"{words(900 + i, 12)} and a long end, number {i}" for i in range(80)]
    texts = {i: [draw.choice(pool[:3] if draw.random() < 0.3 else pool) for _ in range(draw.randint(1, 9))] for i in range(60)}
    docs = spark.createDataFrame([(i, "\n".join(t)) for i, t in texts.items()], "doc_id bigint, text string")
    seen, want = set(), {}
    for i, lines in texts.items():
        want[i] = [x for x in lines if not (x in seen or seen.add(x))]
    found = {r.doc_id: r for r in line_dedup.delete_repeats(docs).collect()}
    assert {i: [x for x in r.text.split("\n") if x] for i, r in found.items()} == want
    assert all(r.removed_lines == len(texts[i]) - len(want[i]) for i, r in found.items())


def test_repeated_lines_stay_once(spark):
    head, run = "This header stands on every page of the site", ["first of three lines", "second of the lines", "the third line"]
    texts = {i: f"{head}\n{words(i, 40)}\n" + "\n".join(run if i > 5 else []) + f"\nown end {i}" for i in range(12)}
    docs = spark.createDataFrame([*texts.items(), (None, None), (20, ""), (21, words(77, 50))], "doc_id bigint, text string")
    found = {r.doc_id: r.text for r in line_dedup.delete_repeats(docs).collect()}
    assert found[0] == texts[0] and found[21] == words(77, 50) and found[20] == "" and found[None] is None
    lines = Counter(x for t in found.values() if t for x in t.split("\n"))
    assert lines[head] == 1 and all(lines[x] == 1 for x in run)
    for i in range(1, 12):  # nothing but repeats is gone
        gone = [x for x in texts[i].split("\n") if x not in found[i].split("\n")]
        assert set(gone) <= {head, *run, ""}
    # A passage whose lines all stood alone in other texts before is still found as a whole.
    passage = [f"short line {i} of it" for i in range(30)]
    alone = [(i, f"{words(200 + i, 12)}\n{x}\n{words(300 + i, 12)}") for i, x in enumerate(passage)]
    whole = [(i, "\n".join([words(400 + i, 12), *passage, words(500 + i, 12)])) for i in (50, 51)]
    found = {r.doc_id: r.text for r in line_dedup.delete_repeats(spark.createDataFrame(alone + whole, "doc_id bigint, text string")).collect()}
    assert found[51] == f"{words(451, 12)}\n{words(551, 12)}" and all(found[i] == t for i, t in alone)
    cleaned = line_dedup.delete_repeats(corpus(spark))
    assert cleaned.count() == corpus(spark).count() and cleaned.columns == [*corpus(spark).columns, "removed_lines"]
    assert line_dedup.delete_repeats(empty(spark)).count() == 0
