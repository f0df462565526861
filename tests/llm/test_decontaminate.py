"""Benchmark passages in documents against a direct comparison of all windows."""

import random
import re

from fundscope.llm import decontaminate

WORD = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m.group().lower(), text or ""))


def direct(docs, items, window=10):
    windows = {}
    for item, text in items:
        found = words(text)
        n = min(window, len(found))
        for at in range(len(found) - n + 1 if found else 0):
            windows.setdefault(tuple(found[at : at + n]), set()).add("" if item is None else str(item))
    out = []
    for doc, text in docs:
        found, hits, held = words(text), set(), set()
        for n in {len(w) for w in windows}:
            for at in range(len(found) - n + 1):
                of = windows.get(tuple(found[at : at + n]))
                if of:
                    hits |= set(range(at, at + n))
                    held |= of
        out.append((doc, len(found), sorted(hits), sorted(held)))
    return sorted(out, key=repr)


def searched(spark, docs, items):
    docs = spark.createDataFrame(docs, "doc_id bigint, text string").selectExpr("*", "1 AS items", "2 AS words")
    found = decontaminate.find_passages(docs, spark.createDataFrame(items, "item_id bigint, text string"))
    return sorted((tuple(r) for r in found.collect()), key=repr)


def test_short_repeated_and_missing_texts(spark):
    docs = [(1, "a b c d e"), (2, "The quick, BROWN fox"), (2, "The quick, BROWN fox"), (3, None), (4, "x " * 12), (5, ""), (None, "one two"), (6, "É été2 ö")]
    items = [(7, "quick brown"), (8, "C"), (9, None), (10, "x " * 11), (None, "one"), (11, "b c d"), (7, "fox"), (12, "été2 ö")]
    assert searched(spark, docs, items) == direct(docs, items)
    assert searched(spark, docs, []) == direct(docs, [])
    assert searched(spark, [], items) == []


def test_every_shared_passage_is_found_whole(spark):
    draw = random.Random(3)  # few different words, so that runs meet by chance too
    items = [(i, " ".join(draw.choices("abcd", k=draw.randint(4, 60)))) for i in range(25)]
    docs = []
    for i in range(120):
        text = draw.choices("abcdefg", k=draw.randint(0, 80))
        passage = words(draw.choice(items)[1])[draw.randint(0, 5) :][: draw.randint(5, 30)]
        docs.append((i, " ".join(text[:40] + passage + text[40:])))
    assert searched(spark, docs, items) == direct(docs, items)
