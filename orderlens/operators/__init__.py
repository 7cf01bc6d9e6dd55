"""Table-level operators: each takes DataFrames and returns a DataFrame (a lazy plan)."""

from orderlens.operators import (
    cleaning,
    distributions,
    exploration,
    facts,
    profiling,
    quantiles,
    reports,
    rfm,
)

__all__ = [
    "cleaning",
    "distributions",
    "exploration",
    "facts",
    "profiling",
    "quantiles",
    "reports",
    "rfm",
]
