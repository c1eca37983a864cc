"""Strict parsers from strings to typed values.

Spark's casts accept padding, missing leading zeros and trailing text, so a malformed date could pass as valid.
Each parser accepts one exact format and returns null otherwise, regardless of the session's ANSI mode or time zone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructType,
    TimestampType,
)

# Accepted formats: a decimal integer, a decimal number, NaN or Infinity, yyyy-MM-dd, and yyyy-MM-dd HH:mm:ss.
_INTEGER_PATTERN = r"\A[+-]?\d+\z"
_NUMBER_PATTERN = (
    r"\A(?:[+-]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)?|NaN|-?Infinity)\z"
)
_DATE_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d\z"
_TIMESTAMP_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\z"


def parse_long(text: Column) -> Column:
    return F.when(text.rlike(_INTEGER_PATTERN), text.try_cast(LongType()))


def parse_double(text: Column) -> Column:
    return F.when(text.rlike(_NUMBER_PATTERN), text.try_cast(DoubleType()))


def parse_date(text: Column) -> Column:
    return F.when(text.rlike(_DATE_PATTERN), text.try_cast(DateType()))


def parse_timestamp(text: Column) -> Column:
    """Parse a timestamp string as UTC."""
    return F.when(
        text.rlike(_TIMESTAMP_PATTERN),
        F.concat(text, F.lit("Z")).try_cast(TimestampType()),
    )


_PARSERS = {
    LongType(): parse_long,
    DoubleType(): parse_double,
    DateType(): parse_date,
    TimestampType(): parse_timestamp,
}


def cast_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Cast columns to their types in ``schema``. Values that cannot be cast become null."""
    return df.withColumns(
        {
            field.name: _cast_column(
                F.col(field.name), field.dataType, schema[field.name].dataType
            )
            for field in df.schema
            if field.name in schema.names
            and field.dataType != schema[field.name].dataType
        }
    )


def _cast_column(
    column: Column, source_type: DataType, target_type: DataType
) -> Column:
    return (
        _PARSERS[target_type](column)
        if source_type == StringType()
        else column.try_cast(target_type)
    )
