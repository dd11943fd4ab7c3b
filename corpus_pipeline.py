"""From raw documents to a training mix, in five stages.

Each stage takes the session, the documents its predecessor kept and the
folder of the tables. It returns a DataFrame that is written as Parquet and
read again as the next stage's documents.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from retentio.llm.benchmark_overlap import drop_leaking
from retentio.llm.credentials import redact_secrets
from retentio.llm.mixing import with_rates
from retentio.llm.near_duplicates import drop_near_duplicates
from retentio.llm.toxicity import drop_toxic

#: Toxic documents are gone by the time of mixing, so the mix has no share for them.
MIX = {"prose": 0.92, "junk": 0.08}


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Removes documents that score as toxic."""
    return drop_toxic(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))


def without_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each group of near duplicates."""
    return drop_near_duplicates(docs)


def without_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Removes documents that repeat a benchmark item."""
    return drop_leaking(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def without_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Blanks out credentials in the texts; no document goes."""
    return redact_secrets(docs)


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Adds the rate at which training should see each document."""
    return with_rates(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"), MIX)


STAGES = [
    ("toxicity", without_toxic),
    ("near_duplicates", without_copies),
    ("benchmark", without_benchmark),
    ("secrets", without_secrets),
    ("mixing", mixed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of `sf_dir`. Results between stages go to a new folder in the warehouse."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    folder = f"{spark.conf.get('spark.sql.warehouse.dir')}/corpus/{uuid.uuid4().hex}"
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
