"""Helpers for selecting columns by type, casting them and detecting missing values."""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, concat_ws, expr, isnan, lit
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DoubleType,
    FloatType,
    NumericType,
    StringType,
    StructField,
)

NUMERIC = "numeric"
TEXT = "text"
OTHER = "other"


def quote_identifier(name: str) -> str:
    """Quote ``name`` as a SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def column(name: str) -> Column:
    """Return the top-level column ``name``, treating dots and backticks as literal characters."""
    return col(quote_identifier(name))


def get_type_kind(data_type: DataType) -> str:
    """Classify a data type as ``NUMERIC``, ``TEXT`` (strings and booleans) or ``OTHER``."""
    if isinstance(data_type, NumericType):
        return NUMERIC
    if isinstance(data_type, (StringType, BooleanType)):
        return TEXT
    return OTHER


def columns_of_kind(
    df: DataFrame, kind: str, exclude: Collection[str] = ()
) -> list[str]:
    """Return column names of the given kind in schema order. ``exclude`` is case-insensitive."""
    excluded = {name.lower() for name in exclude}
    return [
        field.name
        for field in df.schema
        if get_type_kind(field.dataType) == kind and field.name.lower() not in excluded
    ]


def is_numeric(df: DataFrame, name: str) -> bool:
    return get_type_kind(df.select(column(name)).schema[0].dataType) == NUMERIC


def as_number(name: str) -> Column:
    """Cast a numeric column to double, replacing NaN and infinite values with null."""
    value = f"double({quote_identifier(name)})"
    # Spark orders NaN above infinity, so one comparison excludes NaN, +inf and -inf.
    return expr(f"if(abs({value}) < double('inf'), {value}, null)")


def as_text(name: str) -> Column:
    """Cast a column to string, leaving string columns unchanged."""
    return expr(f"string({quote_identifier(name)})")


def as_number_or_text(df: DataFrame, name: str) -> Column:
    """Apply ``as_number`` if the column is numeric, and ``as_text`` otherwise."""
    return as_number(name) if is_numeric(df, name) else as_text(name)


def is_missing(field: StructField) -> Column:
    """Return a predicate that matches nulls, and NaN in floating-point columns."""
    value = column(field.name)
    if isinstance(field.dataType, (FloatType, DoubleType)):
        return value.isNull() | isnan(value)
    return value.isNull()


def composite_label(*names: str, separator: str = ",") -> Column:
    """Concatenate columns into one label. Nulls become empty strings and keep their separator."""
    return concat_ws(separator, *(coalesce(as_text(name), lit("")) for name in names))
