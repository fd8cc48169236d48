"""Column-by-column cleaning with interactive semantics.

Each step touches one column and leaves every other value as it was; the
statistic behind a step (mean, median, mode, fences) is fitted with one
aggregation and applied as a plain column expression.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from typing import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.functions.columns import col, field_type, is_numeric, missing, value
from tessera.functions.ranking import global_row_number
from tessera.operators.profile import iqr_fences, medians, most_frequent


def _replace(df: DataFrame, name: str, expr) -> DataFrame:
    """Same columns in the same order, with ``name`` replaced by ``expr``."""
    dtype = field_type(df, name)
    return df.select([expr.cast(dtype).alias(c) if c == name else col(c) for c in df.columns])


def impute_mean(df: DataFrame, name: str) -> DataFrame:
    """Fill null/NaN with the mean of the observed values of that column."""
    m = df.agg(F.avg(value(df, name).cast("double"))).first()[0]
    if m is None:
        raise ValueError(f"{name}: no observed value to take a mean of")
    return _replace(df, name, F.coalesce(value(df, name), F.lit(m)))


def impute_median(df: DataFrame, name: str) -> DataFrame:
    """Fill null/NaN with the exact median (linear interpolation)."""
    m = medians(df, [name])[name]
    if m is None:
        raise ValueError(f"{name}: no observed value to take a median of")
    return _replace(df, name, F.coalesce(value(df, name), F.lit(m)))


def impute_mode(df: DataFrame, name: str) -> DataFrame:
    """Fill nulls with the most frequent value (ties to the smallest)."""
    if df.where(missing(df, name)).limit(1).count() == 0:
        return df
    m = most_frequent(df, name)
    if m is None:
        return df
    return _replace(df, name, F.coalesce(value(df, name), F.lit(m)))


def impute_constant(df: DataFrame, name: str, constant) -> DataFrame:
    """Fill nulls with a constant, which must be a number for numeric columns."""
    if is_numeric(field_type(df, name)) and not isinstance(constant, (int, float)):
        raise TypeError(f"{name} is numeric: the fill value must be a number")
    return _replace(df, name, F.coalesce(value(df, name), F.lit(constant)))


def drop_missing_rows(df: DataFrame, name: str) -> DataFrame:
    """Rows whose value in ``name`` is present (not null, not NaN)."""
    return df.where(~missing(df, name))


def drop_duplicates(df: DataFrame) -> DataFrame:
    """Each distinct row once (null equals null and NaN equals NaN)."""
    return df.dropDuplicates()


def fit_fences(df: DataFrame, name: str, factor: float = 1.5) -> tuple[float | None, float | None]:
    f = iqr_fences(df, [name], factor).first()
    return f["lower"], f["upper"]


def outlier_cap(df: DataFrame, name: str, factor: float = 1.5) -> DataFrame:
    """Cap values to the IQR fences; missing values stay missing."""
    lo, hi = fit_fences(df, name, factor)
    x = value(df, name)
    if lo is None:
        return _replace(df, name, x)
    capped = F.when(x.isNull(), x).when(x < lo, F.lit(lo)).when(x > hi, F.lit(hi)).otherwise(x)
    return _replace(df, name, capped)


def outlier_remove(df: DataFrame, name: str, factor: float = 1.5) -> DataFrame:
    """Rows whose value lies within the fences (inclusive); missing values are
    dropped too."""
    lo, hi = fit_fences(df, name, factor)
    if lo is None:
        return df.where(F.lit(False))
    return df.where(value(df, name).between(lo, hi))


def shifted_log(x, minimum: float):
    """ln(1 + x - min + 1) when the minimum is not positive, else ln(1 + x)."""
    if minimum is not None and minimum <= 0:
        return F.log1p(x - F.lit(minimum) + F.lit(1.0))
    return F.log1p(x)


def outlier_log(df: DataFrame, name: str) -> DataFrame:
    """Compress a column with a shifted log that keeps order and stays defined."""
    x = value(df, name).cast("double")
    m = df.agg(F.min(x)).first()[0]
    return df.select([shifted_log(x, m).alias(c) if c == name else col(c) for c in df.columns])


def encode_onehot(df: DataFrame, name: str) -> DataFrame:
    """Replace a column by one 0/1 column per observed value (``name_value``);
    a null sets none of them.  The result is as wide as the column has values:
    use a label or capped encoding for columns with very many."""
    values = [r[0] for r in df.where(col(name).isNotNull()).select(col(name)).distinct()
              .orderBy(col(name)).collect()]
    out = []
    for c in df.columns:
        if c == name:
            out += [F.when(col(name) == F.lit(v), 1).otherwise(0).cast("int").alias(f"{name}_{v}")
                    for v in values]
        else:
            out.append(col(c))
    return df.select(out)


def encode_label(df: DataFrame, name: str, out_name: str | None = None) -> DataFrame:
    """Integer codes in sorted text order; a null is the text 'nan' and gets a
    code too.  The code table holds one row per distinct value and is joined
    back (broadcast by AQE when small)."""
    text = F.coalesce(col(name).cast("string"), F.lit("nan"))
    keyed = df.withColumn("__v", text)
    codes = global_row_number(keyed.select("__v").distinct(), [F.col("__v")], "__code")
    codes = codes.select("__v", (F.col("__code") - 1).cast("int").alias("__code"))
    target = out_name or name
    joined = keyed.join(codes, "__v", "left")
    return joined.select([F.col("__code").alias(target) if c == name else col(c)
                          for c in df.columns])


def encode_ordinal(df: DataFrame, name: str, order: list[str], out_name: str | None = None) -> DataFrame:
    """Position of the value in ``order`` (0-based); unknown or missing -1."""
    pos = F.array_position(F.array(*[F.lit(v) for v in order]), col(name)) - 1
    code = F.coalesce(F.when(pos >= 0, pos), F.lit(-1)).cast("int")
    target = out_name or name
    return df.select([code.alias(target) if c == name else col(c) for c in df.columns])


@dataclass
class CleaningPlan:
    """An ordered list of cleaning steps, each fitted on the table as it
    stands before that step, with a log of rows and values changed.

    A step is a function ``df -> (df, values_changed)``; the ``step_*``
    helpers below build the common ones.
    """

    steps: list[tuple[str, Callable[[DataFrame], tuple[DataFrame, int]]]] = field(default_factory=list)

    def add(self, description: str,
            step: Callable[[DataFrame], tuple[DataFrame, int]]) -> "CleaningPlan":
        self.steps.append((description, step))
        return self

    def run(self, df: DataFrame) -> tuple[DataFrame, list[tuple]]:
        """Apply the steps in order; returns the result and the log rows
        (step number, description, rows before, rows after, values changed)."""
        log = []
        current = df
        for i, (description, step) in enumerate(self.steps, start=1):
            before = current.count()
            nxt, changed = step(current)
            after = nxt.count()
            log.append((i, description, before, after, int(changed)))
            current = nxt
        return current, log


def step_drop_duplicates(df: DataFrame) -> tuple[DataFrame, int]:
    out = drop_duplicates(df)
    return out, df.count() - out.count()


def step_fill(kind: str, name: str) -> Callable[[DataFrame], tuple[DataFrame, int]]:
    """Fill missing values of ``name`` by mean, median or mode."""
    fill = {"mean": impute_mean, "median": impute_median, "mode": impute_mode}[kind]

    def run(df: DataFrame) -> tuple[DataFrame, int]:
        gaps = df.where(missing(df, name)).count()
        return (fill(df, name) if gaps else df), gaps
    return run


def step_cap(name: str, factor: float = 1.5) -> Callable[[DataFrame], tuple[DataFrame, int]]:
    """Cap ``name`` to its IQR fences; counts the values moved."""
    def run(df: DataFrame) -> tuple[DataFrame, int]:
        lo, hi = fit_fences(df, name, factor)
        if lo is None:
            return df, 0
        x = value(df, name)
        moved = df.where((x < lo) | (x > hi)).count()
        capped = F.when(x.isNull(), x).when(x < lo, F.lit(lo)).when(x > hi, F.lit(hi)).otherwise(x)
        return _replace(df, name, capped), moved
    return run


CLEANING_LOG_SCHEMA = T.StructType([
    T.StructField("step", T.IntegerType()), T.StructField("description", T.StringType()),
    T.StructField("rows_before", T.LongType()), T.StructField("rows_after", T.LongType()),
    T.StructField("values_changed", T.LongType())])
