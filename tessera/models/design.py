"""Model inputs: training/test windows and the fitted design of a feature
vector (fills, one-hot slots, optional z-scaling) learned on training rows.

The design compiles to one SQL statement, so it runs as a saveable
``SQLTransformer`` stage inside a ``PipelineModel`` and also on streams.
"""

from __future__ import annotations

from dataclasses import dataclass, field, replace
from datetime import datetime, timezone

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.columns import col, value
from tessera.functions.quantiles import fitted_quantiles
from tessera.operators.profile import medians, most_frequent
from tessera.sources.tables import read_table

# rows dated before this instant train a model; rows from it on test it
CUTOFF = datetime(2025, 1, 1, tzinfo=timezone.utc)

SURVIVAL_NUMERIC = ["pclass", "age", "sibsp", "parch", "fare"]
SURVIVAL_TEXT = ["sex", "embarked"]
PRICE_LINEAR = ["living_area", "lot_area", "overall_quality", "year_built"]


def labelled(df: DataFrame, target: str) -> DataFrame:
    """Distinct rows with the target present, NaN read as null."""
    rows = df.dropDuplicates()
    rows = rows.select([value(rows, c).alias(c) for c in rows.columns])
    return rows.where(col(target).isNotNull())


def dated_split(df: DataFrame, date_col: str) -> tuple[DataFrame, DataFrame]:
    """(train, test): dated before the cut-off / from it on; null dates in neither."""
    cut = F.lit(CUTOFF)
    return df.where(col(date_col) < cut), df.where(col(date_col) >= cut)


def survival_windows(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return dated_split(labelled(read_table(spark, data_dir, "passengers"), "survived"), "booked_at")


def price_windows(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return dated_split(labelled(read_table(spark, data_dir, "homes"), "sale_price"), "sold_at")


def _sql_str(v: str) -> str:
    return "'" + str(v).replace("\\", "\\\\").replace("'", "\\'") + "'"


@dataclass
class Design:
    """Fitted feature design: numeric fills (and optional z-scaling), text
    fills and one-hot slots, extra derived numeric expressions."""

    numeric: list[str]
    fills: dict[str, float]
    text: list[str] = field(default_factory=list)
    text_fills: dict[str, str | None] = field(default_factory=dict)
    slots: dict[str, list[str]] = field(default_factory=dict)
    scale: dict[str, tuple[float, float]] | None = None
    derived: dict[str, str] = field(default_factory=dict)
    sources: dict[str, str] = field(default_factory=dict)
    bounds: dict[str, tuple[float, float]] = field(default_factory=dict)

    def names(self) -> list[str]:
        out = [f"f_{c}" for c in self.numeric]
        for c in self.text:
            out += [f"f_{c}__{i}" for i in range(len(self.slots[c]))]
        out += [f"f_{n}" for n in self.derived]
        return out

    def labels(self) -> list[str]:
        """Readable feature names: the column, or column_value for one-hot slots."""
        out = list(self.numeric)
        for c in self.text:
            out += [f"{c}_{v}" for v in self.slots[c]]
        out += list(self.derived)
        return out

    def statement(self) -> str:
        parts = []
        for c in self.numeric:
            src = self.sources.get(c, f"CAST(`{c}` AS DOUBLE)")
            x = f"coalesce(nanvl(CAST({src} AS DOUBLE), CAST(NULL AS DOUBLE)), {float(self.fills[c])!r})"
            if c in self.bounds:
                low, high = self.bounds[c]
                x = f"least(greatest({x}, {low!r}), {high!r})"
            if self.scale is not None:
                m, s = self.scale[c]
                x = f"(({x}) - {m!r}) / {s!r}"
            parts.append(f"{x} AS f_{c}")
        for c in self.text:
            fill = "CAST(NULL AS STRING)" if self.text_fills.get(c) is None else _sql_str(self.text_fills[c])
            for i, v in enumerate(self.slots[c]):
                parts.append(f"CASE WHEN coalesce(`{c}`, {fill}) = {_sql_str(v)} THEN 1.0 ELSE 0.0 END"
                             f" AS f_{c}__{i}")
        for n, expr in self.derived.items():
            parts.append(f"CAST({expr} AS DOUBLE) AS f_{n}")
        return "SELECT *, " + ", ".join(parts) + " FROM __THIS__"

    def stages(self, output: str = "features") -> list:
        return [SQLTransformer(statement=self.statement()),
                VectorAssembler(inputCols=self.names(), outputCol=output, handleInvalid="keep")]


def fit_design(train: DataFrame, numeric: list[str], text: list[str] = (), scale: bool = False,
               derived: dict[str, str] | None = None,
               sources: dict[str, str] | None = None, clip: float | None = None) -> Design:
    """Learn fills (median / most frequent), one-hot slots (all training values,
    sorted: text features are columns of few categories) and optional z-scaling (mean, population std) on training rows.
    ``sources`` gives SQL for numeric inputs computed from raw columns.  ``clip``
    limits filled numbers to that many interquartile ranges around the quartiles."""
    sources = dict(sources or {})
    raw = train
    if sources:
        train = train.withColumns({n: F.expr(e) for n, e in sources.items()})
    med = medians(train, numeric) if numeric else {}
    fills = {c: (med[c] if med[c] is not None else 0.0) for c in numeric}
    text_fills = {c: most_frequent(train, c) for c in text}
    slots = {}
    for c in text:
        vals = [r[0] for r in train.where(col(c).isNotNull()).select(col(c)).distinct()
                .orderBy(col(c)).collect()]
        slots[c] = vals
    d = Design(list(numeric), fills, list(text), text_fills, slots, None, dict(derived or {}), sources)
    if clip is not None:
        filled = SQLTransformer(statement=d.statement()).transform(raw)
        quartiles = fitted_quantiles(filled, [f"f_{c}" for c in numeric], [0.25, 0.75])
        for c in numeric:
            low, high = quartiles[f"f_{c}"] or (0.0, 0.0)
            d.bounds[c] = low - clip * (high - low), high + clip * (high - low)
    return standardised(d, raw) if scale else d


def standardised(design: Design, train: DataFrame) -> Design:
    """The same design with numeric features z-scaled by their mean and population std on training rows."""
    filled = SQLTransformer(statement=design.statement()).transform(train)
    r = filled.agg(*[F.avg(f"f_{c}").alias(f"m{i}") for i, c in enumerate(design.numeric)],
                   *[F.stddev_pop(f"f_{c}").alias(f"s{i}") for i, c in enumerate(design.numeric)]).first()
    return replace(design, scale={c: (r[f"m{i}"], r[f"s{i}"] if r[f"s{i}"] else 1.0) for i, c in enumerate(design.numeric)})


def fit_pipeline(design: Design, estimator, train: DataFrame) -> PipelineModel:
    return Pipeline(stages=[*design.stages(), estimator]).fit(train)


def positive_probability(scored: DataFrame) -> F.Column:
    from pyspark.ml.functions import vector_to_array
    return vector_to_array(F.col("probability"))[1]
