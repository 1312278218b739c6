"""Which model version serves: a candidate replaces the serving one only if it does at least as well.

Both are judged on the same latest rows, which neither was trained on. The version
that loses stays in the registry, and the decision is logged with both versions' metrics.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlake.operators.ml import metrics, registry
from churnlake.operators.ml.model import EXPERIMENT, MODEL_NAME, fit_model, predict
from churnlake.schemas import LABEL

DAY_MS = 86_400_000
RESULT = "version int, train_rows bigint, test_rows bigint, accuracy double, f1 double, roc_auc double, serving boolean"


def latest_rows(frame: DataFrame, days: int) -> tuple[DataFrame, DataFrame, int]:
    """The rows of the last ``days`` days, all others (the untimed included), and the time the days end with."""
    end = frame.agg(F.max("ts_ms")).first()[0] or 0
    return frame.where(F.col("ts_ms") > end - days * DAY_MS), rows_until(frame, end - days * DAY_MS), end


def rows_until(frame: DataFrame, time: int) -> DataFrame:
    """The rows changed up to ``time``, and those without a time."""
    return frame.where(F.col("ts_ms").isNull() | (F.col("ts_ms") <= time))


def train_version(spark: SparkSession, rows: DataFrame, registry_root: str) -> int:
    """Fit the churn model on all of ``rows`` and save it as a new version."""
    rows = rows.drop("ts_ms").persist(StorageLevel.MEMORY_AND_DISK)
    version = registry.save_version(spark, fit_model(rows), registry_root, MODEL_NAME)
    rows.unpersist()
    return version


def measure(registry_root: str, version: int, test: DataFrame) -> dict[str, float | None]:
    """Accuracy, F1 and ROC area (None unless both classes occur) of a saved version on labelled rows."""
    scored = predict(registry.load_version(registry_root, MODEL_NAME, version), test, [LABEL])
    return {
        "accuracy": metrics.accuracy(scored, LABEL).first()["accuracy"],
        "f1": metrics.f1_class1(scored, LABEL).first()["f1"],
        "roc_auc": metrics.roc_auc_value(scored, LABEL, "probability"),
    }


def decide(spark: SparkSession, registry_root: str, candidate: int, test: DataFrame) -> dict[int, dict[str, float | None]]:
    """Compare a saved candidate with the serving version on ``test`` and let the better one serve.

    The candidate needs a ROC area no smaller than that of the serving version. If there is none to
    compare, because ``test`` lacks a class, nothing changes. Returns both versions' metrics.
    """
    serving = registry.serving_version(spark, registry_root, MODEL_NAME)
    if serving is None:
        raise LookupError("no version is serving yet")
    test = test.persist(StorageLevel.MEMORY_AND_DISK)
    found = {v: measure(registry_root, v, test) for v in (serving, candidate)}
    test.unpersist()
    before, after = found[serving]["roc_auc"], found[candidate]["roc_auc"]
    chosen = candidate if after is not None and before is not None and after >= before else serving
    registry.serve(spark, registry_root, MODEL_NAME, chosen)
    figures = {f"{name}_v{v}": x for v, m in found.items() for name, x in m.items() if x is not None}
    registry.log_run(spark, registry_root, EXPERIMENT, "promotion", {"candidate": str(candidate), "replaces": str(serving), "serving": str(chosen)}, figures)
    return found
