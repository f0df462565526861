"""Vector codes against a direct search of every codebook entry."""

import numpy as np

from fundscope.llm import vector_codes


def direct(points, entries):
    apart = ((points[:, None] - entries[None]) ** 2).sum(axis=2)
    return apart.argmin(axis=1), apart.min(axis=1)


def test_search_finds_the_nearest_entry_and_the_lower_number_of_equal_ones():
    draw = np.random.default_rng(1)
    for size, spread in ((1, 9), (7, 3), (256, 2), (256, 500)):  # small spreads give many ties
        points = draw.integers(-spread, spread, (1500, 6)).astype(float)
        entries = draw.integers(-spread, spread, (size, 6)).astype(float)
        found, distance = vector_codes.nearest(points, entries)
        expected, least = direct(points, entries)
        assert (found == expected).all() and (distance == least).all()


def test_codebooks_codes_and_errors_equal_a_direct_calculation(spark):
    draw = np.random.default_rng(2)
    vectors = draw.normal(0, 0.2, (700, 8)).astype(np.float32)
    rows = [(i * 3, v.tolist(), i % 5 or None) for i, v in enumerate(vectors)]
    odd = [(1, None, 1), (2, [], 1), (4, [None] * 8, 1), (5, [float("nan")] * 8, 2), (7, [float("inf")] * 8, 2), (8, [0.5] * 3, 2)]
    table = spark.createDataFrame(rows + odd, "vec_id bigint, embedding array<float>, label int").repartition(5)
    codes, books = vector_codes.compress(table, parts=4, size=16, rounds=3)
    found = {r["vec_id"]: r for r in vector_codes.with_label_error(codes).collect()}

    points = np.floor(vectors.astype(float) * 1024).reshape(-1, 4, 2)
    expected = points[:16].transpose(1, 0, 2).copy()
    for _ in range(3):
        for p in range(4):
            nearest, _ = direct(points[:, p], expected[p])
            for e in set(nearest.tolist()):
                mine = points[nearest == e, p]
                expected[p, e] = mine.sum(axis=0) // len(mine)
    assert (books == expected).all()
    ends = [direct(points[:, p], expected[p]) for p in range(4)]
    errors = sum(e for _, e in ends)
    assert sorted(found) == [r[0] for r in rows]
    for i, (vec_id, _, label) in enumerate(rows):
        same = [errors[k] for k, r in enumerate(rows) if r[2] == label]
        assert list(found[vec_id]["code"]) == [c[i] for c, _ in ends]
        assert (found[vec_id]["error"], found[vec_id]["label_error"]) == (errors[i], sum(same))


def test_empty_table_gives_no_codes(spark):
    codes, books = vector_codes.compress(spark.createDataFrame([], "vec_id bigint, embedding array<float>, label int"))
    assert vector_codes.with_label_error(codes).count() == 0
    assert books.size == 0
