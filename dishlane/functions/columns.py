"""Helpers for referencing dynamically named columns, estimating data size and building large array literals."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

_SLOT_BYTES = 8


def named(name: str) -> Column:
    """Reference a column by its exact name, quoting it so that dots and backticks are treated literally."""
    return F.col("`" + name.replace("`", "``") + "`")


def get_columns_of_type(df: DataFrame, *types: type[DataType]) -> list[str]:
    """Return the names of the columns matching any of the given types, in schema order."""
    return [field.name for field in df.schema if isinstance(field.dataType, types)]


def numeric_array_literal(
    values: Iterable[float], element_type: str = "double"
) -> Column:
    """Build a numeric array literal, passing all values to the JVM in one call. ``values`` must not be empty."""
    return F.split(F.lit(",".join(map(str, values))), ",").cast(
        f"array<{element_type}>"
    )


def estimate_total_bytes(schema: StructType) -> Column:
    """Return an aggregate expression that estimates the in-memory size, in bytes, of a table with this schema."""
    return F.coalesce(
        F.sum(
            F.lit(
                sum(
                    _estimate_value_bytes(named(field.name), field.dataType)
                    for field in schema
                )
            )
        ),
        F.lit(0),
    )


def _estimate_value_bytes(value: Column, data_type: DataType) -> Column | int:
    if isinstance(data_type, (StringType, BinaryType)):
        return 2 * _SLOT_BYTES + F.coalesce(F.octet_length(value), F.lit(0))
    if isinstance(data_type, ArrayType):
        if isinstance(
            element_bytes := _estimate_value_bytes(value[0], data_type.elementType), int
        ):
            content_bytes = element_bytes * F.array_size(value)
        else:
            content_bytes = F.aggregate(
                value,
                F.lit(0),
                lambda acc, x: acc + _estimate_value_bytes(x, data_type.elementType),
            )
        return 3 * _SLOT_BYTES + F.coalesce(content_bytes, F.lit(0))
    if isinstance(data_type, StructType):
        return 2 * _SLOT_BYTES + sum(
            _estimate_value_bytes(value[field.name], field.dataType)
            for field in data_type
        )
    return _SLOT_BYTES
