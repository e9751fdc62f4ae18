"""Evaluate computed columns once, before later filters on them.

The optimizer pushes a filter below the projection that computes its columns and
substitutes each column by its expression. When that expression is costly (a CSV
parse behind many derived fields), the pushed-down condition holds one copy of it
per reference and the filter evaluates it that many times per row. Passing the rows
through a one-element ``inline`` stops the substitution: a condition on generator
output stays above the generator, so each expression is computed once, in the
projection below it. The cost is one struct per row, inside the same codegen stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def fence(df: DataFrame) -> DataFrame:
    """``df`` unchanged, with later filters kept from being evaluated below it."""
    return df.select(F.inline(F.array(F.struct(*[F.col(c) for c in df.columns]))))
