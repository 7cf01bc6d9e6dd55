"""Exact order statistics, quintile bins and quantiles without a global sort.

A window ordered over a whole table runs in one task, and ``percentile`` keeps every distinct
value in one buffer. Both break on a very large table. Quintile scores and quantiles only need
a few order statistics (the key at a handful of sorted positions), and those can be found
exactly by distributed selection:

1. Sample about ``SAMPLE_SIZE`` keys and take, for each wanted position, a bracket of sample
   keys around where that position should fall.
2. One aggregate pass counts the rows below, inside and equal to the ends of each bracket. A
   position inside the ties of an end is answered at once; a bracket that misses its position
   is widened and retried.
3. The rows strictly inside the brackets are reduced to distinct (key, count) pairs. If at most
   ``MAX_WINDOW``, they are collected and the position is read off; otherwise the bracket
   becomes the new table and the search repeats on it, each round shrinking it by a large
   factor.

Whatever the table size, at most ``SAMPLE_SIZE`` sampled keys (a table with fewer rows than
that is taken whole instead of sampled), the bracket counts and ``MAX_WINDOW`` distinct keys
per bracket reach the driver; every pass is an ordinary scan with partial aggregation.
Several key sets of one table (recency, frequency and monetary) share the sample and the
bracket pass.
"""

from __future__ import annotations

import math
from decimal import Decimal
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.sources.store import new_table_path, write_parquet

SAMPLE_SIZE = 10_000
MAX_WINDOW = 10_000


def _lit(v) -> Column:
    return F.lit(v)


def key_compare(keys: list[str], bound: tuple, op: str) -> Column:
    """Lexicographic comparison of the row key ``keys`` with the constant ``bound``.

    ``op`` is ``<``, ``<=``, ``>`` or ``>=``.
    """
    strict = op in ("<", ">")
    less = op in ("<", "<=")
    expr = None
    for i in range(len(keys) - 1, -1, -1):
        col, val = F.col(keys[i]), _lit(bound[i])
        if i == len(keys) - 1:
            if less:
                term = (col < val) if strict else (col <= val)
            else:
                term = (col > val) if strict else (col >= val)
        else:
            first = (col < val) if less else (col > val)
            term = first | ((col == val) & expr)
        expr = term
    return expr


def _key_equals(keys: list[str], bound: tuple) -> Column:
    return reduce(lambda a, b: a & b, [F.col(k) == _lit(v) for k, v in zip(keys, bound)])


def _in_bracket(keys: list[str], lo: tuple | None, hi: tuple | None, open_lo=False, open_hi=False) -> Column:
    conds = []
    if lo is not None:
        conds.append(key_compare(keys, lo, ">" if open_lo else ">="))
    if hi is not None:
        conds.append(key_compare(keys, hi, "<" if open_hi else "<="))
    return reduce(lambda a, b: a & b, conds) if conds else F.lit(True)


def order_statistics(
    df: DataFrame,
    keys: list[str],
    positions: list[int],
    *,
    n: int | None = None,
    sample_size: int = SAMPLE_SIZE,
    max_window: int = MAX_WINDOW,
    seed: int = 7,
) -> dict[int, tuple]:
    """The key tuples at the 1-based ``positions`` of ``df`` sorted ascending by ``keys``.

    Rows count with multiplicity. Keys must be non-null (filter them first). ``n`` is the row
    count if already known. Works for any orderable key columns, including several at once,
    compared lexicographically.
    """
    found = order_statistics_many(
        df, {"k": (keys, positions)}, n=n, sample_size=sample_size, max_window=max_window, seed=seed
    )
    return found["k"]


def order_statistics_many(
    df: DataFrame,
    requests: dict[str, tuple[list[str], list[int]]],
    *,
    n: int | None = None,
    sample_size: int = SAMPLE_SIZE,
    max_window: int = MAX_WINDOW,
    seed: int = 7,
    depth: int = 0,
) -> dict[str, dict[int, tuple]]:
    """``order_statistics`` for several key sets of one table, sharing its passes.

    ``requests`` maps a name to (key columns, positions). One sample and one bracket
    aggregate serve every request; each request then reads its positions off its own
    bracket rows. ``depth`` counts searches nested inside brackets.
    """
    if depth > 40:
        raise RuntimeError("order statistic search did not converge")
    columns = list(dict.fromkeys(c for keys, _ in requests.values() for c in keys))
    data = df.select(*columns)
    if n is None:
        n = data.count()
    wanted = {}
    for name, (_, positions) in requests.items():
        ps = sorted(set(int(p) for p in positions))
        for p in ps:
            if not 1 <= p <= n:
                raise ValueError(f"position {p} outside 1..{n}")
        wanted[name] = ps
    sample = data.sample(False, min(1.0, sample_size / n), seed).collect()
    pending = {}
    for name, (keys, _) in requests.items():
        ordered = sorted(tuple(r[k] for k in keys) for r in sample)
        pending[name] = (keys, ordered, wanted[name])
    out: dict[str, dict[int, tuple]] = {name: {} for name in requests}
    _bracket(data, n, pending, out, sample_size, max_window, seed, depth)
    return out


def _bracket(data, n, pending, out, sample_size, max_window, seed, depth) -> None:
    """Find every pending position by bracketing it between sample keys.

    ``pending`` maps a name to (keys, sorted sample keys, positions); results go to ``out``.
    """
    widen = 1.0
    attempts = 0
    while pending:
        brackets, aggs = {}, []
        for name, (keys, sample, positions) in pending.items():
            size = len(sample)
            # The sample count below a position has standard deviation at most
            # sqrt(size * left_out) / 2, so this margin is about four deviations each way. A
            # sample of all rows leaves no doubt.
            left_out = 1.0 - min(1.0, size / n)
            margin = (2.0 * math.sqrt(size * left_out) + 4 * left_out + 1) * widen
            for t in positions:
                centre = t * size / n
                lo_i, hi_i = int(math.floor(centre - margin)), int(math.ceil(centre + margin))
                lo = sample[lo_i] if 0 <= lo_i < size and attempts < 3 else None
                hi = sample[hi_i] if 0 <= hi_i < size and attempts < 3 else None
                tag = str(len(brackets))
                brackets[(name, t)] = (lo, hi, tag)
                zero = F.lit(0)
                aggs += [
                    (F.count_if(key_compare(keys, lo, "<")) if lo is not None else zero).alias(f"b{tag}"),
                    (F.count_if(_key_equals(keys, lo)) if lo is not None else zero).alias(f"el{tag}"),
                    F.count_if(_in_bracket(keys, lo, hi)).alias(f"i{tag}"),
                    (F.count_if(_key_equals(keys, hi)) if hi is not None else zero).alias(f"eh{tag}"),
                ]
        counts = data.agg(*aggs).first()
        missed: dict[str, tuple] = {}
        narrowed: dict[str, dict[int, tuple]] = {}
        for (name, t), (lo, hi, tag) in brackets.items():
            below, eq_lo, inside, eq_hi = (counts[f"{c}{tag}"] for c in ("b", "el", "i", "eh"))
            if lo is not None and below < t <= below + eq_lo:
                out[name][t] = lo
            elif hi is not None and below + inside - eq_hi < t <= below + inside:
                out[name][t] = hi
            elif below + eq_lo < t <= below + inside - eq_hi:
                narrowed.setdefault(name, {})[t] = (lo, hi, below + eq_lo, inside - eq_lo - eq_hi)
            else:
                keys, sample, _ = pending[name]
                missed.setdefault(name, (keys, sample, []))[2].append(t)
        small_by_name: dict[str, dict[int, tuple]] = {}
        for name, targets in narrowed.items():
            keys = pending[name][0]
            small = small_by_name.setdefault(name, {})
            for t, (lo, hi, below, inside) in targets.items():
                window = data.where(_in_bracket(keys, lo, hi, True, True))
                if inside <= max_window or _distinct_at_most(window, keys, max_window):
                    small[t] = (lo, hi, below)
                else:
                    # Too many distinct keys in the bracket: search inside it, a much
                    # smaller table, with a fresh sample.
                    found = order_statistics_many(
                        window,
                        {"k": (keys, [t - below])},
                        n=inside,
                        sample_size=sample_size,
                        max_window=max_window,
                        seed=seed + 1,
                        depth=depth + 1,
                    )
                    out[name][t] = found["k"][t - below]
        small_by_name = {name: small for name, small in small_by_name.items() if small}
        if small_by_name:
            requests = {name: (pending[name][0], small) for name, small in small_by_name.items()}
            found = _read_off_many(data, requests)
            for name, values in found.items():
                out[name].update(values)
        pending = missed
        widen *= 4.0
        attempts += 1


def _distinct_at_most(df: DataFrame, keys: list[str], limit: int) -> bool:
    return df.select(*keys).distinct().limit(limit + 1).count() <= limit


def _read_off_many(data: DataFrame, requests: dict[str, tuple[list[str], dict[int, tuple]]]) -> dict:
    """Collect the distinct keys strictly inside every request's brackets in one grouped
    pass, and read each position off them.

    ``requests`` maps a name to (keys, {position: (lo, hi, rows below)}). Each request's rows
    are tagged with its name and carry only its own key columns (others null).
    """
    columns = list(dict.fromkeys(c for keys, _ in requests.values() for c in keys))
    types = dict(data.dtypes)
    parts = []
    for name, (keys, brackets) in requests.items():
        window = reduce(
            lambda a, b: a | b, [_in_bracket(keys, lo, hi, True, True) for lo, hi, _ in brackets.values()]
        )
        parts.append(
            data.where(window).select(
                F.lit(name).alias("__request"),
                *[(F.col(c) if c in keys else F.lit(None).cast(types[c])).alias(c) for c in columns],
            )
        )
    pairs = reduce(lambda a, b: a.unionByName(b), parts).groupBy("__request", *columns).count().collect()
    out = {}
    for name, (keys, brackets) in requests.items():
        ordered = sorted((tuple(r[k] for k in keys), r["count"]) for r in pairs if r["__request"] == name)
        found = {}
        for t, (lo, hi, below) in brackets.items():
            need = t - below
            seen = 0
            for k, c in ordered:
                if (lo is not None and k <= lo) or (hi is not None and k >= hi):
                    continue
                seen += c
                if seen >= need:
                    found[t] = k
                    break
            else:
                raise RuntimeError("order statistic bracket lost its position")
        out[name] = found
    return out


def quintile_positions(n: int) -> list[int]:
    """Sorted positions whose keys are the four quintile edges among ``n`` rows.

    With ascending rank ``r`` the bin is ``max(1, ceil(5 (r - 1) / (n - 1)))``; the bin
    exceeds ``k`` exactly when more than ``floor(k (n - 1) / 5)`` rows sort before the row,
    that is when the row's key exceeds the key at position ``floor(k (n - 1) / 5) + 1``.
    """
    return [k * (n - 1) // 5 + 1 for k in range(1, 5)]


def quintile_edges(df: DataFrame, keys: list[str], n: int | None = None, **kw) -> list[tuple]:
    """The four edge keys for ``quintile_bin``; empty when ``df`` is empty."""
    if n is None:
        n = df.select(*keys).count()
    if n == 0:
        return []
    positions = quintile_positions(n)
    stats = order_statistics(df, keys, positions, n=n, **kw)
    return [stats[p] for p in positions]


def quintile_edges_many(df: DataFrame, key_sets: dict[str, list[str]], n: int) -> dict[str, list[tuple]]:
    """``quintile_edges`` for several key sets of one table with ``n`` rows, sharing passes."""
    if n == 0:
        return {name: [] for name in key_sets}
    positions = quintile_positions(n)
    stats = order_statistics_many(df, {name: (keys, positions) for name, keys in key_sets.items()}, n=n)
    return {name: [stats[name][p] for p in positions] for name in key_sets}


def quintile_bin(keys: list[str], edges: list[tuple]) -> Column:
    """Bin 1-5: one plus the number of edges the row's key exceeds.

    Equal keys share a bin (rank ties take the lowest rank); with a key that is unique per
    row, such as (count, id), ties are split by the later columns.
    """
    terms = [F.when(key_compare(keys, e, ">"), 1).otherwise(0) for e in edges]
    return reduce(lambda a, b: a + b, terms, F.lit(1)).cast("int")


def _as_float(v) -> float:
    return float(v) if isinstance(v, (Decimal, int, float)) else v


def exact_quantiles(
    df: DataFrame,
    column: str,
    probs: list[float],
    n: int | None = None,
    materialize: bool = False,
    middle_mean: bool = False,
) -> list[float] | None:
    """Exact linearly interpolated quantiles of the non-null values of ``column``.

    The value at ``p`` lies at 0-based sorted position ``(n - 1) p``, between neighbours ``a``
    and ``b``: ``a + (b - a) * frac``. With ``middle_mean`` a value half way between two is
    their mean ``(a + b) / 2`` (a median of an even count). ``None`` when there are no values.
    With ``materialize`` the single value column is stored first (Parquet in the shared
    folder), so that the selection passes scan it instead of recomputing ``df``'s plan.
    """
    values = df.select(column).where(F.col(column).isNotNull())
    if materialize:
        values = write_parquet(values, new_table_path(values.sparkSession, f"values_{column}"))
    return exact_quantiles_many(values, {column: probs}, n=n, middle_mean=middle_mean)[column]


def exact_quantiles_many(
    df: DataFrame, requests: dict[str, list[float]], n: int | None = None, middle_mean: bool = False
) -> dict[str, list[float] | None]:
    """``exact_quantiles`` for several columns of one table whose values are all non-null,
    sharing the selection passes."""
    if n is None:
        n = df.count()
    if n == 0:
        return {c: None for c in requests}
    plans, stat_requests = {}, {}
    for column, probs in requests.items():
        plan, needed = [], set()
        for p in probs:
            pos = (n - 1) * p
            lo = int(math.floor(pos))
            hi = min(lo + 1, n - 1)
            plan.append((lo, hi, pos - lo))
            needed.update({lo + 1, hi + 1})
        plans[column] = plan
        stat_requests[column] = ([column], sorted(needed))
    stats = order_statistics_many(df, stat_requests, n=n)
    out = {}
    for column, plan in plans.items():
        values = []
        for lo, hi, frac in plan:
            a, b = _as_float(stats[column][lo + 1][0]), _as_float(stats[column][hi + 1][0])
            if frac == 0 or a == b:
                values.append(a)
            elif middle_mean and frac == 0.5:
                values.append((a + b) / 2.0)
            else:
                values.append(a + (b - a) * frac)
        out[column] = values
    return out
