"""Numeric column expressions shared by the analyses."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

NUMERIC_TYPES = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType,
                 T.DoubleType, T.DecimalType)
FLOAT_TYPES = (T.FloatType, T.DoubleType)


def nan_to_null(col: Column | str) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return F.nanvl(c, F.lit(None).cast("double"))


def nan_to_null_columns(df: DataFrame) -> DataFrame:
    """Replace NaN by NULL in every floating column, keeping names and order."""
    floats = [f.name for f in df.schema.fields if isinstance(f.dataType, FLOAT_TYPES)]
    if not floats:
        return df
    return df.withColumns({name: nan_to_null(F.col(f"`{name}`")).cast(
        df.schema[name].dataType) for name in floats})


def is_missing(df: DataFrame, name: str) -> Column:
    """NULL, or NaN in floating columns."""
    c = F.col(f"`{name}`")
    if isinstance(df.schema[name].dataType, FLOAT_TYPES):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def numeric_columns(df: DataFrame, include_bool: bool = False) -> list[str]:
    out = []
    for f in df.schema.fields:
        if isinstance(f.dataType, NUMERIC_TYPES) or (include_bool and isinstance(f.dataType, T.BooleanType)):
            out.append(f.name)
    return out


def string_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]


def safe_div(num: Column, den: Column, default=None) -> Column:
    """num / den, or ``default`` when den is zero or null."""
    q = F.try_divide(num, den)
    return q if default is None else F.coalesce(q, F.lit(default))


def pct(num: Column, den: Column, digits: int | None = None, default=0.0) -> Column:
    value = safe_div(num * F.lit(100.0), den, default)
    return F.bround(value, digits) if digits is not None else value


def family_of(data_type: T.DataType) -> str:
    """Type family: numeric, datetime, boolean or categorical."""
    if isinstance(data_type, NUMERIC_TYPES):
        return "numeric"
    if isinstance(data_type, (T.TimestampType, T.TimestampNTZType, T.DateType)):
        return "datetime"
    if isinstance(data_type, T.BooleanType):
        return "boolean"
    return "categorical"


MONEY_DECIMAL = "decimal(24,6)"


def _exact_sum(c: Column) -> Column:
    """Sum as double, NULL when no value.

    Decimal arithmetic makes the total independent of partitioning and order. Values that a
    decimal can't hold (tiny, huge or infinite ones) are summed as doubles instead.
    """
    exact = c.try_cast(MONEY_DECIMAL)
    inexact = F.max(c.isNotNull() & ~exact.cast("double").eqNullSafe(c.cast("double")))
    return F.when(inexact, F.sum(c.cast("double"))).otherwise(F.sum(exact).cast("double"))


def money_sum(col: Column | str) -> Column:
    """Sum of a money column as double; 0 when no value."""
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce(_exact_sum(c), F.lit(0.0))


def money_mean(col: Column | str) -> Column:
    """Sum divided by the count of non-null values; NULL when none."""
    c = F.col(col) if isinstance(col, str) else col
    return F.try_divide(_exact_sum(c), F.count(c).cast("double"))


# Text that reads as a number: decimal or scientific notation, or NaN / infinity words.
NUMBER_PATTERN = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"
NUMBER_WORDS = ["nan", "inf", "+inf", "-inf", "infinity", "+infinity", "-infinity"]


def text_to_double(col: Column | str) -> Column:
    """The text as a double, NULL when it is not a number (checked by shape before casting)."""
    c = F.col(col) if isinstance(col, str) else col
    looks = c.rlike(NUMBER_PATTERN) | F.lower(F.trim(c)).isin(*NUMBER_WORDS)
    return F.when(looks, c.try_cast("double"))
