"""Column expressions shared by the operators."""

from brewlens.functions.nulls import (
    distinct_count_with_null,
    exact_avg,
    nan_to_null,
    strict_avg,
    strict_stddev,
)

__all__ = ["distinct_count_with_null", "exact_avg", "nan_to_null", "strict_avg", "strict_stddev"]
