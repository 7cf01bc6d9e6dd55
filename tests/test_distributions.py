"""Histograms and correlations against NumPy and pandas."""

import numpy as np
import pandas as pd

from orderlens.operators import distributions as D


def _hist(spark, values, bins, below=None):
    df = spark.createDataFrame([(None if v is None else float(v),) for v in values], "x double")
    return [tuple(r) for r in D.histogram(df, "x", bins, below).orderBy("bin").collect()]


def test_histogram_matches_numpy(spark):
    rng = np.random.default_rng(1)
    values = np.round(rng.exponential(30.0, 2000), 2)
    kept = values[values < 100]
    got = _hist(spark, list(values) + [None], 40, 100)
    counts, edges = np.histogram(kept, bins=40)
    assert [g[3] for g in got] == list(counts)
    assert np.allclose([g[1] for g in got], edges[:-1]) and got[-1][2] == kept.max()


def test_histogram_edges_on_a_grid(spark):
    values = [i / 100 for i in range(0, 101)]
    got = _hist(spark, values, 50)
    counts, _ = np.histogram(values, bins=50)
    assert [g[3] for g in got] == list(counts)


def test_constant_histogram_widens_range(spark):
    got = _hist(spark, [3, 3], 2)
    assert got == [(0, 2.5, 3.0, 0), (1, 3.0, 3.5, 2)]


def test_empty_histogram_has_no_rows(spark):
    assert _hist(spark, [500, None], 10, 100) == []


def test_pairwise_correlation(spark):
    rows = [(1.0, 2.0, 5.0), (2.0, None, 5.0), (3.0, 7.0, 5.0), (None, 9.0, 5.0), (5.0, 8.0, 5.0)]
    df = spark.createDataFrame(rows, "a double, b double, c double")
    got = {(r[0], r[1]): r[2] for r in D.correlation_matrix(df, ["a", "b", "c"]).collect()}
    want = pd.DataFrame(rows, columns=["a", "b", "c"]).corr()
    assert abs(got[("a", "b")] - 0.933257) < 1e-6
    assert abs(got[("a", "b")] - want.loc["a", "b"]) < 1e-12
    assert got[("b", "a")] == got[("a", "b")]
    assert got[("a", "a")] == 1.0
    assert got[("a", "c")] is None and got[("c", "c")] is None
    assert len(got) == 9
