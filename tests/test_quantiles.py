"""The distributed exact quantiles equal Spark's exact percentile, including sketch-sized groups."""

import random

import pytest
from pyspark.sql import functions as F

from fundscope.operators.quantiles import exact_quantiles

PROBS = [0.0, 0.05, 0.25, 0.5, 0.75, 0.95, 1.0]
NAMES = [f"q{i}" for i in range(len(PROBS))]


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_matches_exact_percentile(spark, seed):
    rnd = random.Random(seed)
    rows = []
    for g, n in (("big", 20000), ("mid", 700), ("tiny", 1), ("pair", 2)):
        for _ in range(n):
            # A mix of heavily repeated round amounts and continuous values.
            v = float(rnd.choice([100, 500, 1000])) if rnd.random() < 0.4 else round(rnd.uniform(-50, 5000), 2)
            rows.append((g, v))
    rows += [("same", 4.0)] * 300 + [("nulls", None), ("nulls", 1.0)]
    df = spark.createDataFrame(rows, "g string, v double")
    got = {r.g: r for r in exact_quantiles(df, ["g"], "v", PROBS, NAMES, accuracy=500).collect()}
    want = df.where("v IS NOT NULL").groupBy("g").agg(F.count("*").alias("n"), F.percentile("v", PROBS).alias("q")).collect()
    assert set(got) == {r.g for r in want}
    for r in want:
        assert got[r.g].n == r.n
        for name, expected in zip(NAMES, r.q):
            assert got[r.g][name] == pytest.approx(expected, rel=1e-12, abs=1e-12), (r.g, name)
