"""The labelled training frame of the churn model."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlake.schemas import CATEGORICAL_FEATURES, FEATURE_LOG_ORDER, LABEL, NUMERIC_FEATURES


class LabelError(ValueError):
    """The label column is absent, or its values are not exactly the two classes 0 and 1."""


def missing_as_null(c: str) -> F.Column:
    """A numeric feature as double with NaN turned into NULL."""
    d = F.col(c).cast("double")
    return F.when(~F.isnan(d), d)


def present_features(df: DataFrame) -> tuple[list[str], list[str]]:
    """(numeric, categorical) churn features that exist in ``df``, in model order."""
    return [c for c in NUMERIC_FEATURES if c in df.columns], [c for c in CATEGORICAL_FEATURES if c in df.columns]


def feature_list(df: DataFrame) -> list[str]:
    """Features the training run reports, in its logging order."""
    return [c for c in FEATURE_LOG_ORDER if c in df.columns]


def training_frame(silver: DataFrame, check_labels: bool = True, keep: tuple[str, ...] = ()) -> DataFrame:
    """Rows with a label; numeric features as doubles (NaN as NULL), categories as written, label as int.

    ``keep`` names further columns to carry along.

    Fails when the label column is absent, and (with ``check_labels``) when
    the remaining labels are not exactly 0 and 1 — one small aggregate.
    """
    if LABEL not in silver.columns:
        raise LabelError(f"column '{LABEL}' is missing; there is nothing to train on")
    numeric, categorical = present_features(silver)
    frame = silver.where(F.col(LABEL).isNotNull()).select(
        *[missing_as_null(c).alias(c) for c in numeric],
        *[F.col(c) for c in categorical],
        F.col(LABEL).cast("int").alias(LABEL),
        *keep,
    )
    if check_labels:
        check_binary_labels(frame)
    return frame


def check_binary_labels(frame: DataFrame) -> None:
    stats = frame.agg(
        F.count_if(~F.col(LABEL).isin(0, 1)).alias("other"),
        F.count_if(F.col(LABEL) == 0).alias("zeros"),
        F.count_if(F.col(LABEL) == 1).alias("ones"),
    ).first()
    if stats["other"]:
        raise LabelError(f"labels other than 0 and 1 found in '{LABEL}' ({stats['other']} rows)")
    if not stats["zeros"] or not stats["ones"]:
        raise LabelError(f"'{LABEL}' holds a single class; a binary model needs both 0 and 1")
