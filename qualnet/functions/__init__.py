"""Column-level helpers shared by the operators (all Spark built-ins)."""

from qualnet.functions.nulls import (
    bind_rows,
    col_of,
    na_sum,
    ratio,
    ratio_or_zero,
    round_half,
    with_app,
)

__all__ = ["bind_rows", "col_of", "na_sum", "ratio", "ratio_or_zero", "round_half", "with_app"]
