"""Exact order statistics and quintile bins against plain Python, NumPy and pandas."""

import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from orderlens.operators import quantiles as Q


def _bins(spark, values, keys=("v",)):
    df = spark.createDataFrame([(i, float(v)) for i, v in enumerate(values)], "id int, v double")
    edges = Q.quintile_edges(df, list(keys))
    return [r[0] for r in df.orderBy("id").select(Q.quintile_bin(list(keys), edges)).collect()]


def test_quantile_ties_leave_a_bin_empty(spark):
    assert _bins(spark, [1, 2, 2, 2, 3, 4, 5, 6, 7, 8]) == [1, 1, 1, 1, 3, 3, 4, 4, 5, 5]


def test_duplicate_edges(spark):
    assert _bins(spark, [1, 1, 1, 1, 2]) == [1, 1, 1, 1, 5]


def test_seven_equal_frequencies_split_by_id(spark):
    df = spark.createDataFrame([(f"c{i}", 1) for i in range(7)], "id string, f int")
    edges = Q.quintile_edges(df, ["f", "id"])
    got = [r[0] for r in df.orderBy("id").select(Q.quintile_bin(["f", "id"], edges)).collect()]
    assert got == [1, 1, 2, 3, 4, 5, 5]


def test_single_row_is_bin_one(spark):
    assert _bins(spark, [42.0]) == [1]


def test_bins_match_ranked_qcut_where_it_applies(spark):
    rng = random.Random(3)
    values = [float(rng.randint(0, 40)) for _ in range(300)]
    got = _bins(spark, values)
    ranks = pd.Series(values).rank(method="min")
    n = len(values)
    want = [max(1, int(np.ceil(5 * (r - 1) / (n - 1)))) for r in ranks]
    assert got == want
    cut = pd.qcut(pd.Series(values), 5, labels=False, duplicates="drop")
    if cut.nunique() == 5:
        assert got == [int(c) + 1 for c in cut]


@pytest.mark.parametrize("window", [Q.MAX_WINDOW, 50])
def test_order_statistics_match_sorting(spark, window):
    rng = random.Random(11)
    values = [rng.choice([rng.randint(0, 30), rng.random() * 1000]) for _ in range(2000)]
    df = spark.createDataFrame([(float(v),) for v in values], "v double")
    positions = [1, 2, 17, 500, 1000, 1999, 2000]
    got = Q.order_statistics(df, ["v"], positions, sample_size=200, max_window=window)
    ordered = sorted(values)
    assert {p: got[p][0] for p in positions} == {p: ordered[p - 1] for p in positions}


def test_order_statistics_with_a_hot_value(spark):
    values = [7.0] * 3000 + [float(i) for i in range(1000)]
    df = spark.createDataFrame([(v,) for v in values], "v double")
    got = Q.order_statistics(df, ["v"], [1, 1500, 3500, 4000], sample_size=100, max_window=20)
    ordered = sorted(values)
    assert {p: v[0] for p, v in got.items()} == {p: ordered[p - 1] for p in [1, 1500, 3500, 4000]}


def test_exact_quantiles_match_numpy(spark):
    rng = np.random.default_rng(5)
    values = np.round(rng.gamma(2.0, 50.0, 999), 2)
    df = spark.createDataFrame([(float(v),) for v in values] + [(None,)], "v double")
    got = Q.exact_quantiles(df, "v", [0.25, 0.5, 0.75])
    want = np.percentile(values, [25, 50, 75])
    assert np.allclose(got, want, rtol=1e-12)


def test_even_median_is_mean_of_middle_values(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (10.0,)], "v double")
    assert Q.exact_quantiles(df, "v", [0.5], middle_mean=True) == [2.5]


def test_empty_input_gives_no_quantiles(spark):
    df = spark.createDataFrame([(None,)], "v double")
    assert Q.exact_quantiles(df, "v", [0.5]) is None
    assert Q.quintile_edges(df.where(F.col("v").isNotNull()), ["v"]) == []


def test_shared_passes_for_several_key_sets(spark):
    rng = random.Random(21)
    rows = [(f"id{i:04d}", rng.randint(1, 4), round(rng.random() * 500, 2), rng.randint(0, 60)) for i in range(1500)]
    df = spark.createDataFrame(rows, "id string, f int, m double, r int")
    n = len(rows)
    positions = Q.quintile_positions(n)
    got = Q.order_statistics_many(
        df,
        {"f": (["f", "id"], positions), "m": (["m"], positions), "r": (["r"], positions)},
        n=n,
        sample_size=150,
        max_window=40,
    )
    by_f = sorted((f, i) for i, f, _, _ in rows)
    by_m = sorted(m for _, _, m, _ in rows)
    by_r = sorted(r for _, _, _, r in rows)
    assert got["f"] == {p: by_f[p - 1] for p in positions}
    assert got["m"] == {p: (by_m[p - 1],) for p in positions}
    assert got["r"] == {p: (by_r[p - 1],) for p in positions}
