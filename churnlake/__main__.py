"""Submit the main jobs: ``spark-submit churnlake/__main__.py JOB ...`` or ``python -m churnlake JOB ...``.

A job that fails, a data-quality gate included, ends the process with an error, which stops a workflow.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from churnlake.operators import quality
from churnlake.operators.ml import model
from churnlake.plans import erasure, lake_jobs
from churnlake.plans.silver_jobs import publish_gold
from churnlake.schemas import SILVER
from churnlake.sources.layers import read_parquet
from churnlake.sources.topics import TopicLog
from churnlake.streaming.bronze import land_bronze
from churnlake.streaming.runner import Trigger, run_to_end


def _silver(spark: SparkSession, a: argparse.Namespace):
    return read_parquet(spark, f"{a.lake}/silver", SILVER)


def _land(spark: SparkSession, a: argparse.Namespace) -> None:
    log = TopicLog(bootstrap_servers=a.kafka)
    run_to_end(land_bronze(spark, log, a.bronze, f"{a.lake}/checkpoints/bronze", a.topics, trigger=Trigger(available_now=True)))


JOBS = {
    "land": (_land, "land what is new in the topics as bronze files"),
    "refine": (lambda s, a: lake_jobs.bronze_to_silver(s, a.bronze, f"{a.lake}/silver"), "rebuild silver from all bronze files"),
    "refine-new": (lambda s, a: lake_jobs.incremental_silver_refresh(s, a.bronze, f"{a.lake}/incremental"), "bring silver up to date with new bronze files"),
    "validate": (lambda s, a: quality.validation_step(_silver(s, a), quality.customer_suite(), f"{a.lake}/reports/customers_validation", a.gate), "check silver and write the report"),
    "summarise": (lambda s, a: publish_gold(s, _silver(s, a), f"{a.lake}/gold/customers_kpis"), "publish the gold KPIs"),
    "train": (lambda s, a: model.train_and_evaluate(s, _silver(s, a), f"{a.lake}/registry"), "train and save a new churn model"),
    "refresh": (lambda s, a: lake_jobs.hourly_customer_refresh(s, a.bronze, a.lake, f"{a.lake}/registry", a.gate), "refine, validate, summarise and train"),
    "erase": (lambda s, a: erasure.erase_deleted_customers(s, a.bronze, f"{a.lake}/silver", f"{a.lake}/erasures"), "erase deleted customers from bronze and silver"),
}


def main(arguments: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="churnlake", description=__doc__, formatter_class=argparse.RawDescriptionHelpFormatter)
    jobs = parser.add_subparsers(dest="job", required=True)
    for name, (_, what) in JOBS.items():
        job = jobs.add_parser(name, help=what)
        job.add_argument("--lake", required=True, help="folder of silver, gold, reports and models")
        if name in ("land", "refine", "refine-new", "refresh", "erase"):
            job.add_argument("--bronze", required=True, help="folder of the bronze store")
        if name in ("validate", "refresh"):
            job.add_argument("--gate", action="store_true", help="fail if a quality rule fails")
        if name == "land":
            job.add_argument("--kafka", required=True, help="bootstrap servers")
            job.add_argument("--topics", nargs="*", help="topics to land; all by default")
    chosen = parser.parse_args(arguments)
    spark = SparkSession.builder.appName(f"churnlake {chosen.job}").getOrCreate()
    JOBS[chosen.job][0](spark, chosen)


if __name__ == "__main__":
    main()
