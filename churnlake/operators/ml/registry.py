"""Model versions and training runs, kept as files under a registry folder.

A model is saved as ``<root>/models/<name>/<version>``: each save takes the
next number and never overwrites; a version counts once its ``_COMMITTED``
marker is written, so a save cut short by a failure is never loaded. Runs are appended as
``(experiment, run_id, run_name, kind, key, value)`` rows to a Parquet
table ``<root>/runs``. Which version serves is an empty file ``<root>/serving/<name>/<number>-<version>``;
the highest number counts.
"""

from __future__ import annotations

import uuid

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

RUN_SCHEMA = "experiment string, run_id string, run_name string, kind string, key string, value string"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


COMMITTED = "_COMMITTED"


def _numbered(spark: SparkSession, root: str, name: str) -> list[tuple[int, bool]]:
    fs, p = _fs(spark, f"{root}/models/{name}")
    if not fs.exists(p):
        return []
    out = []
    for st in fs.listStatus(p):
        n = st.getPath().getName()
        if st.isDirectory() and n.isdigit():
            out.append((int(n), fs.exists(st.getPath().suffix(f"/{COMMITTED}"))))
    return sorted(out)


def versions(spark: SparkSession, root: str, name: str) -> list[int]:
    """Completely saved versions of a model, ascending."""
    return [v for v, done in _numbered(spark, root, name) if done]


def save_version(spark: SparkSession, model: PipelineModel, root: str, name: str) -> int:
    """Save the model (preprocessing and classifier together) as the next version; returns it.

    The number is one above every existing folder, finished or not, so a
    save never writes into an earlier attempt's folder.
    """
    version = max([v for v, _ in _numbered(spark, root, name)] or [0]) + 1
    path = f"{root}/models/{name}/{version}"
    model.write().save(path)
    fs, p = _fs(spark, f"{path}/{COMMITTED}")
    fs.create(p, False).close()
    return version


def load_version(root: str, name: str, version: int) -> PipelineModel:
    return PipelineModel.load(f"{root}/models/{name}/{version}")


def load_latest(spark: SparkSession, root: str, name: str) -> tuple[PipelineModel, int]:
    vs = versions(spark, root, name)
    if not vs:
        raise FileNotFoundError(f"no saved version of model '{name}' under {root}")
    return load_version(root, name, vs[-1]), vs[-1]


def serve(spark: SparkSession, root: str, name: str, version: int) -> None:
    """Make a saved version the one that scoring loads. Earlier decisions are kept as history."""
    if version not in versions(spark, root, name):
        raise FileNotFoundError(f"no saved version {version} of model '{name}' under {root}")
    fs, p = _fs(spark, f"{root}/serving/{name}/{len(_decisions(spark, root, name)):08d}-{version}")
    fs.create(p, False).close()


def _decisions(spark: SparkSession, root: str, name: str) -> list[str]:
    fs, p = _fs(spark, f"{root}/serving/{name}")
    return sorted(s.getPath().getName() for s in fs.listStatus(p)) if fs.exists(p) else []


def serving_version(spark: SparkSession, root: str, name: str) -> int | None:
    """The version made to serve last, or None."""
    made = _decisions(spark, root, name)
    return int(made[-1].split("-")[1]) if made else None


def load_serving(spark: SparkSession, root: str, name: str) -> tuple[PipelineModel, int]:
    """The serving model and its version; the latest one if none was ever chosen."""
    version = serving_version(spark, root, name)
    return load_latest(spark, root, name) if version is None else (load_version(root, name, version), version)


def log_run(
    spark: SparkSession,
    root: str,
    experiment: str,
    run_name: str,
    params: dict[str, str],
    metrics: dict[str, float],
) -> str:
    """Append one run's parameters and metrics to the run table; returns the new run id."""
    run_id = uuid.uuid4().hex
    rows = [(experiment, run_id, run_name, "param", k, str(v)) for k, v in params.items()]
    rows += [(experiment, run_id, run_name, "metric", k, repr(float(v))) for k, v in metrics.items()]
    spark.createDataFrame(rows, RUN_SCHEMA).coalesce(1).write.mode("append").parquet(f"{root}/runs")
    return run_id


def runs(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.schema(RUN_SCHEMA).parquet(f"{root}/runs")
