"""Mixing, fingerprints, scoring, quality selection and page text."""

import hashlib
import math
import re
from collections import Counter
from functools import cache

import numpy as np
from pyspark.sql import functions as F

from fundscope.llm import fingerprints, importance, mixing, scoring, web_text
from tests.llm.texts import corpus, empty, words


def test_mix_reaches_its_targets(spark):
    rows = [(i, words(i, 20 + i % 50), f"s{min(i % 10, 3)}") for i in range(900)] + [(900, None, None), (901, "a b", None)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string")
    found = mixing.mix(docs, rows_per_bucket=50).collect()
    assert sorted(found) == sorted(mixing.mix(docs, rows_per_bucket=50).collect())
    assert sorted(r.doc_id for r in found) == list(range(902))
    sizes, taken, target = {}, {}, {}
    for r in found:
        assert r.taken <= 3 * r.size
        sizes[r.source] = sizes.get(r.source, 0) + r.size
        taken[r.source] = taken.get(r.source, 0) + r.taken
        target[r.source] = r.target
    # Sharing by weight again and again until no source is above its limit.
    order = ["s0", "s1", "s2", "s3", None]
    weight, want, left = dict(zip(order, [5, 2, 1, 5, 2], strict=True)), {}, sum(sizes.values())
    while over := [s for s in weight if left * weight[s] / sum(weight.values()) > 3 * sizes[s]]:
        for s in over:
            want[s] = 3 * sizes[s]
        left = sum(sizes.values()) - sum(want.values())
        weight = {s: w for s, w in weight.items() if s not in over}
    want |= {s: left * w / sum(weight.values()) for s, w in weight.items()}
    assert all(math.isclose(target[s], want[s], rel_tol=1e-9) for s in order)
    assert all(abs(taken[s] - target[s]) <= 35 for s in order)  # half the longest text
    assert mixing.mix(empty(spark)).count() == 0


def test_fingerprints_of_edited_texts(spark):
    docs = corpus(spark).where("doc_id is not null").dropDuplicates()
    rows = sorted(((r.doc_id, r.text or "") for r in docs.collect()), reverse=True)
    found = {r.doc_id: r for r in fingerprints.compare_with_edits(docs, rows_per_range=9).collect()}
    assert len(found) == len(rows)
    prints = {}
    for i, (doc, text) in enumerate(rows):
        after, cut = rows[(i + 1) % len(rows)][1], len(text) // 3
        edited = text[: len(text) - cut] + after[:cut]
        assert found[doc].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        assert found[doc].n_chars == len(text)
        hashes = fingerprints.PrefixHashes.of(edited)
        assert found[doc].edited_fingerprint == fingerprints.written(hashes, hashes.sample())
        assert prints.setdefault(text, found[doc].fingerprint) == found[doc].fingerprint
        agree = next((k for k, (a, b) in enumerate(zip(text, edited)) if a != b), min(len(text), len(edited)))
        assert found[doc].common_prefix == agree
    assert len(set(prints.values())) == len(prints)
    long = [r for r in found.values() if 500 < r.n_chars < 5000]
    assert np.mean([r.near_edited for r in long]) > 0.3 > np.mean([r.near_next for r in long])
    assert fingerprints.compare_with_edits(empty(spark)).count() == 0


def test_scores_predict_held_out_texts(spark):
    rows = [(i, words(i, 200)) for i in range(60)] + [(60, None), (61, ""), (None, "ka lo")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    found = scoring.score_texts(docs, F.coalesce(F.col("doc_id") % 5 == 0, F.lit(False)), block_bytes=20_000).collect()
    assert len(found) == len(rows)
    held = [r for r in found if r.held_out and r.n_tokens > 1]
    codes = np.bincount(np.frombuffer("".join(t or "" for _, t in rows).encode(), np.uint8))
    share = codes[codes > 0] / codes.sum()
    assert len(held) == 12 and all(r.bits_per_byte < -(share * np.log2(share)).sum() - 0.8 for r in held)
    empty_texts = [r for r in found if r.doc_id in (60, 61)]
    assert [r.n_tokens for r in empty_texts] == [1, 1] and empty_texts[0].score == empty_texts[1].score
    assert scoring.score_texts(empty(spark), F.lit(False)).count() == 0


def test_most_strings_are_found_without_a_search(monkeypatch):
    strings = scoring.byte_strings([scoring.spelled(words(i, 2000).encode()) for i in range(20)])[0]
    keys = np.unique(strings)
    search, searched = np.searchsorted, []
    monkeypatch.setattr(np, "searchsorted", lambda a, v: searched.append(len(v)) or search(a, v))
    assert (keys[scoring.finder(keys)(strings)] == strings).all()
    assert 0 < sum(searched) < len(strings) / 3
    assert scoring.finder(keys[:1])(keys[:1]).tolist() == [0]


def test_string_probabilities_add_up(spark):
    texts = [scoring.spelled(words(i, 50).encode()) for i in range(5)]
    strings, n = np.unique(scoring.byte_strings(texts)[0], return_counts=True)
    context = int(strings[n.argmax()]) >> 8
    every = [(context << 8 | b, int(dict(zip(strings.tolist(), n.tolist(), strict=True)).get(context << 8 | b, 0))) for b in range(256)]
    others = [(s, c) for s, c in zip(strings.tolist(), n.tolist(), strict=True) if s >> 8 != context]
    scores = scoring.string_scores(spark.createDataFrame([*every, *others], "string bigint, n bigint"), group_rows=100)
    total = scores.where(F.shiftright("string", 8) == context).agg(F.sum(F.pow(F.lit(10.0), "score"))).first()[0]
    assert math.isclose(total, 1, rel_tol=1e-6)


def tree_score(counts: dict[int, int], string: int) -> float:
    """log10 probability of a string's last byte, node by node down the whole context tree."""

    @cache
    def tally(bit: int, prefix: int, depth: int, context: int) -> tuple[int, int]:
        sums = [0, 0]
        for s, n in counts.items():
            if (s & 255) >> (8 - bit) == prefix and (s >> 8) % (1 << 8 * depth) == context:
                sums[s >> (7 - bit) & 1] += n
        return sums[0], sums[1]

    def own(zeros: int, ones: int) -> float:
        return math.lgamma(zeros + 0.5) + math.lgamma(ones + 0.5) - math.lgamma(zeros + ones + 1) - math.log(math.pi)

    @cache
    def weighted(bit: int, prefix: int, depth: int, context: int) -> float:
        alone = own(*tally(bit, prefix, depth, context))
        if depth == scoring.DEPTH:
            return alone
        deeper = {(s >> 8) % (1 << 8 * (depth + 1)) for s in counts if (s & 255) >> (8 - bit) == prefix}
        below = sum(weighted(bit, prefix, depth + 1, c) for c in deeper if c % (1 << 8 * depth) == context)
        return float(np.logaddexp(alone, below)) - math.log(2)

    total = 0.0
    for bit in range(8):
        prefix, chance = (string & 255) >> (8 - bit), None
        for depth in range(scoring.DEPTH, -1, -1):
            node = bit, prefix, depth, (string >> 8) % (1 << 8 * depth)
            seen = tally(*node)
            if not sum(seen):
                continue
            here = (seen[string >> (7 - bit) & 1] + 0.5) / (sum(seen) + 1)
            share = math.exp(own(*seen) - math.log(2) - weighted(*node)) if depth < scoring.DEPTH else 1.0
            chance = here if chance is None else share * here + (1 - share) * chance
        total += math.log10(0.5 if chance is None else chance)
    return total


def test_scores_equal_a_direct_calculation(spark):
    texts = {0: "ka lo ka", 1: "KA  lo\tmi", 2: None, 3: "ka mi ka lo", 4: "lo ru"}
    docs = spark.createDataFrame([*texts.items()], "doc_id bigint, text string")
    found = {r.doc_id: r for r in scoring.score_texts(docs, F.col("doc_id") >= 3).collect()}
    strings = {i: scoring.byte_strings([scoring.spelled((t or "").encode())])[0].tolist() for i, t in texts.items()}
    learned = Counter(s for i in range(3) for s in strings[i])
    counts = {s: learned[s] for each in strings.values() for s in each}
    tokens = {i: [*re.findall(r"[^\x20\x09-\x0D]+", (t or "").lower()), "end"] for i, t in texts.items()}
    known = Counter(w for i in range(3) for w in tokens[i])
    floor = sum(known.values()) + len(known) + 1
    for i, r in found.items():
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(tokens[i]), sum(w in known for w in tokens[i]), sum(known.values()))
        assert math.isclose(r.base_score, sum(math.log10((known[w] + 1) / floor) for w in tokens[i]), rel_tol=1e-9)
        assert math.isclose(r.score, sum(tree_score(counts, s) for s in strings[i]), rel_tol=1e-6), i


def test_quality_selection_drops_marked_texts(spark):
    # Made-up junk: ordinary words with symbols attached.
    rows = [(i, words(i, 120) if i % 4 else words(i, 120).replace(" ", "## ")) for i in range(600)]
    docs = spark.createDataFrame([*rows, (600, None), (601, " ")], "doc_id bigint, text string")
    labels = docs.where("doc_id < 300").select("doc_id", (F.col("doc_id") % 4 != 0).alias("good"))
    found = {r.doc_id: r.kept for r in importance.resample(docs, labels).collect()}
    assert len(found) == 602 and not found[600] and not found[601]
    unseen = range(300, 600)
    assert sum(found[i] for i in unseen if i % 4) >= 215 and sum(found[i] for i in unseen if i % 4 == 0) <= 10
    assert importance.resample(empty(spark), labels).count() == 0


def test_kth_largest(spark):
    values = spark.range(5000).select((F.col("id") * 7919 % 5003).cast("double").alias("v"))
    want = sorted((r.v for r in values.collect()), reverse=True)
    assert [importance.kth_largest(values, "v", k, few=100) for k in (1, 77, 2500, 5000)] == [want[k - 1] for k in (1, 77, 2500, 5000)]


PAGE = """<html><head><title>t</title><style>p{{}}</style></head><body><header><h1>Site</h1></header><nav><ul><li>Menu</ul></nav>
<div class="cookie-notice">We use cookies</div><article><header><h1>Head &amp; line {0}</h1></header><p>One<br>two &eacute; <b>bo</b>ld
<p>Three {0}<script>var a = "<p>no</p>";</script><aside>Aside</aside><form><input> Send</form></p></article>
<section id="comments"><article>Nice!</article></section><footer>&copy;</footer>"""


def test_article_text(spark):
    odd = [(90, None, None), (91, "http://b.example/", ""), (92, "x", "plain &lt;text&gt; < 3")]
    framed = "<div><div>Site name and slogan</div><div><p>Story {0} is here</p></div></div>"  # a site without article elements
    rows = [(i, f"http://a.example/{i}", PAGE.format(i)) for i in range(9)]
    rows += [(20 + i, f"http://c.example/{i}", framed.format(i)) for i in range(9)] + odd
    pages = spark.createDataFrame(rows, "page_id bigint, url string, html string")
    found = {r.page_id: r.text for r in web_text.main_text(pages).collect()}
    assert found[4] == "Head & line 4\nOne two é bold\nThree 4"
    assert found[23] == "Story 3 is here"
    assert found[90] == found[91] == "" and found[92] == "plain <text> < 3"
    assert web_text.main_text(pages.limit(0)).count() == 0


def test_recurring_parts_without_a_telling_name_go(spark):
    box = "<div class=x1><div>Read us every day</div><div>Printed on paper</div></div>"
    inside = f"<body>{box}<article><p>Story {{0}}</p>{box}<p>The same last words</p></article></body>"
    rows = [(i, f"http://a.example/{i}", inside.format(i)) for i in range(8)]
    rows += [(50, "http://b.example/0", inside.format(50))]  # nothing recurs on a site with one page
    pages = spark.createDataFrame(rows, "page_id bigint, url string, html string")
    found = {r.page_id: r.text for r in web_text.main_text(pages).collect()}
    assert all(found[i] == f"Story {i}\nThe same last words" for i in range(8))
    assert found[50] == "Story 50\nRead us every day\nPrinted on paper\nThe same last words"
