"""Serialise nested columns to strings for formats without nested types, such as CSV."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, MapType, StructType

_KEEP_NULLS = {"ignoreNullFields": "false"}
_NESTED = ArrayType | MapType | StructType


def flatten_nested(df: DataFrame) -> DataFrame:
    """Convert arrays to comma-separated strings, skipping null elements, and maps and structs to JSON."""
    nested_fields = (
        field for field in df.schema if isinstance(field.dataType, _NESTED)
    )
    return df.withColumns(
        {
            field.name: _flatten_column(df[field.name], field.dataType)
            for field in nested_fields
        }
    )


def _flatten_column(column: Column, data_type: DataType) -> Column:
    if not isinstance(data_type, ArrayType):
        return F.to_json(column, _KEEP_NULLS)
    if isinstance(data_type.elementType, _NESTED):
        return F.array_join(
            F.transform(column, lambda element: F.to_json(element, _KEEP_NULLS)), ","
        )
    return F.array_join(column.cast("array<string>"), ",")


def flatten_json(name: str) -> Column:
    """Convert a JSON array string to a comma-separated string, leaving other values unchanged."""
    return F.expr(
        f"IF(startswith({name}, '['), array_join(from_json({name}, 'array<string>'), ','), {name})"
    )
