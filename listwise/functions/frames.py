"""Whole-frame helpers used when history rows arrive in loosely typed form."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def stringify_nested(df: DataFrame, drop: tuple[str, ...] = ("_id",)) -> DataFrame:
    """Drop store identifiers and turn every struct, array or map column into JSON text."""
    keep = [f for f in df.schema.fields if f.name not in drop]
    nested = (T.StructType, T.ArrayType, T.MapType)
    return df.select(*[
        F.to_json(F.col(f.name)).alias(f.name) if isinstance(f.dataType, nested) else F.col(f.name)
        for f in keep
    ])


def category_filter(df: DataFrame, column: str, values) -> DataFrame:
    """Rows whose ``column`` equals one of ``values`` (a single value or a list)."""
    vals = [values] if isinstance(values, str) else list(values)
    return df.where(F.col(column).isin(*vals))
