"""Property tests: histogram bins against NumPy, quintile bins against ranked quantile cuts."""

import numpy as np
import pandas as pd
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from orderlens.operators import distributions as D
from orderlens.operators import quantiles as Q

values = st.lists(
    st.floats(min_value=-1000, max_value=1000, allow_nan=False).map(lambda v: round(v, 2)), min_size=1, max_size=60
)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(xs=values, bins=st.integers(min_value=1, max_value=12))
def test_histogram_counts_match_numpy(spark, xs, bins):
    df = spark.createDataFrame([(x,) for x in xs], "x double")
    got = [r["row_count"] for r in D.histogram(df, "x", bins).orderBy("bin").collect()]
    lo, hi = min(xs), max(xs)
    if lo == hi:
        lo, hi = lo - 0.5, hi + 0.5
    want, _ = np.histogram(xs, bins=bins, range=(lo, hi))
    assert got == list(want)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(xs=st.lists(st.integers(min_value=0, max_value=9), min_size=2, max_size=50))
def test_quintile_bins_follow_the_rank_rule(spark, xs):
    df = spark.createDataFrame([(i, float(x)) for i, x in enumerate(xs)], "id int, v double")
    edges = Q.quintile_edges(df, ["v"])
    got = [r[0] for r in df.orderBy("id").select(Q.quintile_bin(["v"], edges)).collect()]
    n = len(xs)
    ranks = pd.Series(xs).rank(method="min")
    assert got == [max(1, int(np.ceil(5 * (r - 1) / (n - 1)))) for r in ranks]
    cut = pd.qcut(pd.Series(xs, dtype=float), 5, labels=False, duplicates="drop")
    if cut.nunique() == 5:
        assert got == [int(c) + 1 for c in cut]
