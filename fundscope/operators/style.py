"""What a scheme behaves like: the mix of indices that follows its returns best."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

INDICES = ("Nifty 50 TRI", "Nifty Midcap 150 TRI", "Nifty Smallcap 250 TRI", "Gilt Index", "Liquid Debt Index")


def best_mix(products: np.ndarray, own: np.ndarray) -> np.ndarray:
    """The weights, none negative and summing to 1, that minimise ``w products w - 2 own w``.

    For each choice of indices with a weight, the least value under the sum alone
    solves linear equations. The best of the choices without a negative weight is the answer.
    """
    n, best, least = len(own), None, np.inf
    for size in range(1, n + 1):
        for chosen in map(list, combinations(range(n), size)):
            equations = np.ones((size + 1, size + 1))
            equations[:size, :size], equations[size, size] = products[np.ix_(chosen, chosen)], 0
            # The unknowns of like size, so that small returns don't vanish beside the ones.
            scale = max(np.abs(equations[:size, :size]).max(), 1e-300)
            equations[:size, :size] /= scale
            solved = np.linalg.lstsq(equations, np.append(own[chosen] / scale, 1.0), rcond=None)[0][:size]
            if solved.min() < -1e-12:
                continue
            weights = np.zeros(n)
            weights[chosen] = np.maximum(solved, 0) / np.maximum(solved, 0).sum()
            value = weights @ products @ weights - 2 * own @ weights
            if value < least:
                best, least = weights, value
    return best


def style_mix(nav: DataFrame, totals: DataFrame, indices: Sequence[str] = INDICES) -> DataFrame:
    """Per scheme and index: its weight in the mix whose daily returns follow the scheme's best.

    Names are matched without case and spaces. Returns run from one day on which
    the scheme and all indices have a finite value above zero to the next such day.
    Schemes without any are left out. ``residual`` is the root mean square of what the
    mix doesn't explain. Returns are summed up per scheme first, so only one row per scheme
    reaches the solver.
    """

    def plain(name: Column) -> Column:
        return F.lower(F.regexp_replace(name, " ", ""))

    def usable(value: str) -> Column:
        return (F.col(value) > 0) & (F.col(value) < float("inf"))

    wanted = {name: name.replace(" ", "").lower() for name in indices}
    series = totals.where(usable("tri_value") & plain(F.col("index_name")).isin(list(wanted.values())))
    spelled = series.groupBy(plain(F.col("index_name")).alias("_plain")).agg(F.min("index_name").alias("index_name"))
    series = series.join(F.broadcast(spelled), "index_name")  # one row per index
    wide = series.groupBy("date").agg(*(F.max(F.when(F.col("_plain") == key, F.col("tri_value"))).alias(f"f{i}") for i, key in enumerate(wanted.values())))
    factors = [f"f{i}" for i in range(len(indices))]
    prices = nav.where(usable("nav")).groupBy("amfi_code", "date").agg(F.max("nav").alias("own")).join(wide.dropna(), "date")
    by_scheme = Window.partitionBy("amfi_code").orderBy("date")
    returns = prices.select("amfi_code", *((F.col(c) / F.lag(c).over(by_scheme) - 1).alias(c) for c in ["own", *factors])).where("own is not null")
    columns = ["own", *factors]
    pairs = [(a, b) for i, a in enumerate(columns) for b in columns[i:]]
    sums = returns.groupBy("amfi_code").agg(F.count("*").alias("n"), F.array(*(F.sum(F.col(a) * F.col(b)) for a, b in pairs)).alias("sums"))

    def solve(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        upper = np.triu_indices(len(columns))
        for part in parts:
            rows = []
            for code, n, values in part.itertuples(index=False):
                square = np.zeros((len(columns), len(columns)))
                square[upper] = values
                square = square + np.triu(square, 1).T
                weights = best_mix(square[1:, 1:], square[0, 1:])
                left = np.append(1.0, -weights)
                residual = float(np.sqrt(max(left @ square @ left, 0.0) / n))
                rows += [(code, name, float(w), n, residual) for name, w in zip(indices, weights, strict=True)]
            yield pd.DataFrame(rows, columns=["amfi_code", "index_name", "weight", "n_returns", "residual"])

    return sums.mapInPandas(solve, "amfi_code bigint, index_name string, weight double, n_returns bigint, residual double")
