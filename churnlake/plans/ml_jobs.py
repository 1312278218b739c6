"""Churn model jobs: training frame, split, preprocessing, fit, scoring, versions and run log."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlake.operators import customers
from churnlake.operators.ml import model as churn
from churnlake.operators.ml import drift, prep, promotion, registry
from churnlake.operators.ml.frame import present_features, training_frame as frame_of
from churnlake.operators.ml.requests import rejected_requests, request_records
from churnlake.operators.ml.selection import approx_median
from churnlake.operators.ml.split import stratified_split as split_frame
from churnlake.plans.silver_jobs import silver
from churnlake.schemas import CATEGORICAL_FEATURES, LABEL, NUMERIC_FEATURES
from churnlake.sources.layers import read_table, write_parquet
from churnlake.workspace import job_root


TRAINING_FRAME_SQL = """
SELECT CASE WHEN isnan(age::DOUBLE) THEN NULL ELSE age::DOUBLE END AS age,
       CASE WHEN isnan(annual_income_usd) THEN NULL ELSE annual_income_usd END AS annual_income_usd,
       CASE WHEN isnan(total_orders::DOUBLE) THEN NULL ELSE total_orders::DOUBLE END AS total_orders,
       CASE WHEN isnan(avg_order_value) THEN NULL ELSE avg_order_value END AS avg_order_value,
       country, gender, churn::INTEGER AS churn
FROM customer_versions WHERE churn IS NOT NULL
"""

MEDIAN_FILLS_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS feature, median(CASE WHEN isnan({c}::DOUBLE) THEN NULL ELSE {c}::DOUBLE END) AS fill "
    f"FROM customer_versions WHERE churn IS NOT NULL"
    for c in NUMERIC_FEATURES
)

MODE_FILLS_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS feature, (SELECT {c} FROM customer_versions WHERE churn IS NOT NULL AND {c} IS NOT NULL "
    f"GROUP BY {c} ORDER BY count(*) DESC, {c} ASC LIMIT 1) AS fill"
    for c in CATEGORICAL_FEATURES
)

CHURN_DRIFT_SQL = """
WITH labelled AS (SELECT *, floor(ts_ms / 3600000.0) AS hour FROM customer_versions WHERE churn IN (0, 1)),
     latest AS (SELECT min(hour) AS first_hour FROM (
                  SELECT DISTINCT hour FROM labelled WHERE hour IS NOT NULL ORDER BY hour DESC LIMIT 24)),
     tagged AS (SELECT *, coalesce(hour >= first_hour, false) AS recent FROM labelled, latest),
     figures AS (
""" + " UNION ALL ".join(
    f"SELECT '{measure}' AS measure, count(x) FILTER (NOT recent) AS training_rows, "
    f"avg(x) FILTER (NOT recent) AS training_mean, count(x) FILTER (recent) AS recent_rows, "
    f"avg(x) FILTER (recent) AS recent_mean "
    f"FROM (SELECT recent, CASE WHEN NOT isnan({column}::DOUBLE) THEN {column}::DOUBLE END AS x FROM tagged)"
    for measure, column in drift.MEASURES.items()
) + """)
SELECT *, abs(recent_mean - training_mean) > 0.1 * abs(training_mean) AS drifted FROM figures
"""


def training_frame(spark: SparkSession, tables: str) -> DataFrame:
    """The labelled churn training frame of silver."""
    return frame_of(silver(spark, tables))


def stratified_split(spark: SparkSession, tables: str) -> DataFrame:
    """The training frame tagged 'train' or 'test' (seed 42, 20% test, class shares kept)."""
    return split_frame(training_frame(spark, tables), LABEL, 0.2, 42)


def impute_median(spark: SparkSession, tables: str) -> DataFrame:
    """Exact median fill value per numeric feature over the training frame."""
    frame = training_frame(spark, tables)
    fill = prep.fit_fill_values(frame, NUMERIC_FEATURES, [])
    rows = [(c, fill.medians[c]) for c in NUMERIC_FEATURES]
    return spark.createDataFrame(rows, "feature string, fill double")


def approx_median_impute(spark: SparkSession, tables: str) -> DataFrame:
    """Approximate median fill values (rank error at most 1/10000 of the values) from one sketch pass."""
    med = approx_median(training_frame(spark, tables), NUMERIC_FEATURES, accuracy=10_000)
    return spark.createDataFrame([(c, med[c]) for c in NUMERIC_FEATURES], "feature string, fill double")


def impute_mode(spark: SparkSession, tables: str) -> DataFrame:
    """Most frequent fill value per categorical feature over the training frame."""
    modes = prep.most_frequent(training_frame(spark, tables), CATEGORICAL_FEATURES)
    return spark.createDataFrame([(c, modes[c]) for c in CATEGORICAL_FEATURES], "feature string, fill string")


def _whole_frame_preprocessing(frame: DataFrame) -> PipelineModel:
    numeric, categorical = present_features(frame)
    return prep.fit_preprocessing(frame, numeric, categorical)


def feature_assembly(spark: SparkSession, tables: str) -> DataFrame:
    """Every training-frame row as its filled, encoded feature array, with the label."""
    frame = training_frame(spark, tables)
    model = _whole_frame_preprocessing(frame)
    return model.transform(frame).select(prep.feature_array(frame).alias("features"), LABEL)


def requests_table(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "score_requests")


def one_hot_encode(spark: SparkSession, tables: str) -> DataFrame:
    """Country and gender of every request record as indicators over the training frame's categories."""
    model = _whole_frame_preprocessing(training_frame(spark, tables))
    recs = request_records(requests_table(spark, tables))
    out = model.transform(recs)
    return out.select(
        "request_id",
        "record_index",
        *[prep.vector_to_array(F.col(f"{c}__vec"), "float64").alias(f"{c}_vec") for c in CATEGORICAL_FEATURES],
    )


def logistic_fit(spark: SparkSession, tables: str) -> DataFrame:
    """Coefficients of the churn logistic regression fitted on the whole training frame."""
    return churn.coefficients(churn.fit_model(training_frame(spark, tables), max_iter=1000))


def logistic_predict(spark: SparkSession, tables: str) -> DataFrame:
    """Churn probability and class of every request record under the whole-frame model."""
    model = churn.fit_model(training_frame(spark, tables), max_iter=1000)
    return churn.predict(model, request_records(requests_table(spark, tables)), ["request_id", "record_index"])


def churn_model_training(spark: SparkSession, tables: str, registry_root: str | None = None) -> DataFrame:
    """Train, evaluate, log and save a new version of the churn model."""
    root = registry_root or job_root(spark, "registry")
    return churn.train_and_evaluate(spark, silver(spark, tables), root)


def _trained_registry(spark: SparkSession, tables: str) -> str:
    root = job_root(spark, "registry")
    churn_model_training(spark, tables, root)
    return root


def churn_batch_scoring(spark: SparkSession, tables: str) -> DataFrame:
    """Every current customer scored with the serving churn model."""
    root = _trained_registry(spark, tables)
    model, version = registry.load_serving(spark, root, churn.MODEL_NAME)
    current = customers.current_state(silver(spark, tables))
    scored = churn.predict(model, current, ["customer_id"])
    return scored.withColumn("model_version", F.lit(version).cast("int"))


def score_requests(model: PipelineModel, requests: DataFrame, rejected_path: str | None = None) -> DataFrame:
    """Score every record of every accepted request; rejected requests go to ``rejected_path`` with a reason."""
    if rejected_path is not None:
        write_parquet(rejected_requests(requests), rejected_path)
    return churn.predict(model, request_records(requests), ["request_id", "record_index"])


def churn_request_scoring(spark: SparkSession, tables: str) -> DataFrame:
    """Every request record scored with the serving churn model; rejected requests are written aside."""
    root = _trained_registry(spark, tables)
    model, _ = registry.load_serving(spark, root, churn.MODEL_NAME)
    return score_requests(model, requests_table(spark, tables), f"{root}/rejected_requests")


def model_save_load(spark: SparkSession, tables: str) -> DataFrame:
    """Train and save a model, load it back, and compare its scores with those of the fitted model itself."""
    root = job_root(spark, "registry")
    frame_silver = silver(spark, tables)
    fitted: list = []
    churn.train_and_evaluate(spark, frame_silver, root, keep=fitted.append)
    in_memory = fitted[0]
    other = spark.newSession()
    loaded, version = registry.load_latest(other, root, churn.MODEL_NAME)
    keys = ["request_id", "record_index"]
    a = score_requests(in_memory, requests_table(spark, tables))
    b = score_requests(loaded, read_table(other, tables, "score_requests"))
    joined = a.alias("a").join(b.alias("b"), keys, "full_outer")
    same = (
        F.col("a.probability").eqNullSafe(F.col("b.probability"))
        & F.col("a.prediction").eqNullSafe(F.col("b.prediction"))
    )
    return joined.select(*keys, F.lit(version).cast("int").alias("version"), F.coalesce(same, F.lit(False)).alias("same"))


def run_log(spark: SparkSession, tables: str) -> DataFrame:
    """The run table after two training runs."""
    root = job_root(spark, "registry")
    s = silver(spark, tables)
    for _ in range(2):
        churn.train_and_evaluate(spark, s, root)
    return registry.runs(spark, root)


def customer_churn_drift(spark: SparkSession, tables: str) -> DataFrame:
    """Churn rate and feature means of the latest 24 silver hours against those logged for the rows before.

    The verdict, to retrain or not, is logged beside the figures.
    """
    root = job_root(spark, "registry")
    earlier, recent = drift.split_recent(silver(spark, tables))
    run_id = drift.log_profile(spark, root, earlier, churn.EXPERIMENT)
    report = drift.compare(spark, root, run_id, recent)
    verdict = {"compared_with": run_id, "retrain": str(drift.needs_retraining(report)).lower()}
    registry.log_run(spark, root, churn.EXPERIMENT, "drift_check", verdict, {})
    return report


def churn_model_promotion(spark: SparkSession, tables: str, registry_root: str | None = None) -> DataFrame:
    """A candidate trained a week later than the serving model replaces it if it does as well on the latest week.

    One row per version: the rows it was trained and tested on, its metrics, and whether it serves from now on.
    """
    root = registry_root or job_root(spark, "registry")
    test, known, end = promotion.latest_rows(frame_of(silver(spark, tables), keep=("ts_ms",)), days=7)
    earlier = promotion.rows_until(known, end - 14 * promotion.DAY_MS)
    present = promotion.train_version(spark, earlier, root)
    registry.serve(spark, root, churn.MODEL_NAME, present)
    candidate = promotion.train_version(spark, known, root)
    found = promotion.decide(spark, root, candidate, test)
    serving, tested = registry.serving_version(spark, root, churn.MODEL_NAME), test.count()
    rows = [
        (version, trained.count(), tested, *(found[version][m] for m in ("accuracy", "f1", "roc_auc")), version == serving)
        for version, trained in ((present, earlier), (candidate, known))
    ]
    return spark.createDataFrame(rows, promotion.RESULT)
