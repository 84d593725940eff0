"""Column helpers that shape how Spark evaluates an expression."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def materialized(df: DataFrame, name: str, expr) -> DataFrame:
    """``df`` with column ``name = expr``, evaluated exactly once per row.

    The value is produced by a one-row generator, which the optimizer neither
    merges into later projections nor lets later filters look through, so an
    expensive expression is not copied into every predicate that uses it.
    """
    keep = [F.col(c) for c in df.columns]
    return df.select(*keep, F.inline(F.array(F.struct(expr.alias(name)))))

