"""Small helpers for building column expressions."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, functions as F


def free_prefix(df: DataFrame) -> str:
    """Underscores, as many as it takes for no column to begin with them."""
    prefix = "_"
    while any(c.startswith(prefix) for c in df.columns):
        prefix += "_"
    return prefix


def bind(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value computed once however often it is used."""
    return F.element_at(F.transform(F.array(value), use), 1)
