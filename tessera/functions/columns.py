"""Column helpers: quoting, type groups, missing values."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

NUMERIC_TYPES = (T.ByteType, T.ShortType, T.IntegerType, T.LongType,
                 T.FloatType, T.DoubleType, T.DecimalType)
FLOATING_TYPES = (T.FloatType, T.DoubleType)


def col(name: str) -> Column:
    """Column by exact name; names may hold spaces, dots or ``$``."""
    return F.col(f"`{name}`")


def is_numeric(dtype: T.DataType) -> bool:
    return isinstance(dtype, NUMERIC_TYPES)


def is_floating(dtype: T.DataType) -> bool:
    return isinstance(dtype, FLOATING_TYPES)


def numeric_columns(df: DataFrame, exclude: tuple[str, ...] = ()) -> list[str]:
    return [f.name for f in df.schema.fields
            if is_numeric(f.dataType) and f.name not in exclude]


def string_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]


def field_type(df: DataFrame, name: str) -> T.DataType:
    return df.schema[name].dataType


def value(df: DataFrame, name: str) -> Column:
    """The column with NaN read as missing (null); other types unchanged."""
    c = col(name)
    if is_floating(field_type(df, name)):
        return F.nanvl(c, F.lit(None).cast(field_type(df, name)))
    return c


def missing(df: DataFrame, name: str) -> Column:
    """True where the value is null, or NaN for floating columns."""
    c = col(name)
    if is_floating(field_type(df, name)):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def nan_to_null(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Turn NaN into null in floating columns, keeping order and names."""
    names = set(columns) if columns is not None else None
    return df.select([
        value(df, f.name).alias(f.name)
        if is_floating(f.dataType) and (names is None or f.name in names)
        else col(f.name)
        for f in df.schema.fields])


def utc_date(ts: Column) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def weekday_monday0(date: Column) -> Column:
    """Day of week with Monday = 0 .. Sunday = 6."""
    return F.weekday(date)


def one_per_key(rows: DataFrame, key: str) -> DataFrame:
    """The smallest row of each key, whatever the order of the input."""
    names = [c for c in rows.columns if c != key]
    return rows.groupBy(key).agg(F.min(F.struct(*names)).alias("row")).select(key, "row.*")
