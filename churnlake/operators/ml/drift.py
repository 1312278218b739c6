"""Whether customers have changed since the churn model was trained.

A training run logs the churn rate and the feature means it saw; later rows are
compared with those figures, and a large enough difference asks for a new model.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlake.functions.timebuckets import millis_hour_index
from churnlake.operators.ml import registry
from churnlake.schemas import LABEL, NUMERIC_FEATURES

#: Measure names and the columns they are means of.
MEASURES = {"churn_rate": LABEL} | {c: c for c in NUMERIC_FEATURES}
PROFILE_RUN = "training_profile"
REPORT = (
    "measure string, training_rows bigint, training_mean double, recent_rows bigint, recent_mean double, drifted boolean"
)


def split_recent(silver: DataFrame, hours: int = 24) -> tuple[DataFrame, DataFrame]:
    """Labelled rows as (earlier, recent): recent ones lie in the latest ``hours`` UTC hours that hold any."""
    labelled = silver.where(F.col(LABEL).isin(0, 1))
    hour = millis_hour_index(F.col("ts_ms"))
    latest = labelled.select(hour.alias("hour")).dropna().distinct().orderBy(F.desc("hour")).limit(hours)
    first = latest.agg(F.min("hour")).first()[0]
    recent = F.lit(False) if first is None else F.coalesce(hour >= first, F.lit(False))
    return labelled.where(~recent), labelled.where(recent)


def profile(rows: DataFrame) -> dict[str, tuple[int, float | None]]:
    """Per measure, the number of values and their mean; NULL and NaN are left out."""
    values = {m: F.nanvl(F.col(c).cast("double"), F.lit(None).cast("double")) for m, c in MEASURES.items()}
    found = rows.agg(*[F.struct(F.count(v), F.avg(v)).alias(m) for m, v in values.items()]).first()
    return {m: tuple(found[m]) for m in MEASURES}


def log_profile(spark: SparkSession, registry_root: str, training_rows: DataFrame, experiment: str) -> str:
    """Log what a training run saw; returns the id of the logged run."""
    figures = {}
    for measure, (count, mean) in profile(training_rows).items():
        figures[f"{measure}_rows"] = count
        if mean is not None:
            figures[f"{measure}_mean"] = mean
    return registry.log_run(spark, registry_root, experiment, PROFILE_RUN, {}, figures)


def compare(spark: SparkSession, registry_root: str, run_id: str, recent_rows: DataFrame, tolerance: float = 0.1) -> DataFrame:
    """One row per measure: logged and recent figures, and whether the means differ by more than ``tolerance``.

    The tolerance is a share of the logged mean. ``drifted`` is NULL where a side has no values.
    """
    logged = {r.key: float(r.value) for r in registry.runs(spark, registry_root).where(F.col("run_id") == run_id).collect()}
    report = []
    for measure, (count, mean) in profile(recent_rows).items():
        before = logged.get(f"{measure}_mean")
        drifted = None if before is None or mean is None else abs(mean - before) > tolerance * abs(before)
        report.append((measure, int(logged[f"{measure}_rows"]), before, count, mean, drifted))
    return spark.createDataFrame(report, REPORT)


def needs_retraining(report: DataFrame) -> bool:
    """The verdict: true when any measure has drifted."""
    return not report.where("drifted").isEmpty()
