"""Tables that readers see all at once.

A load writes each table into folders of its own and then publishes them: one
small record under the base folder names the folders that make up every table.
Readers go by the newest record.  A load that stops before it publishes leaves
nothing readable, and a later one replaces or extends all tables in one step.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

RECORD = "version long, folders map<string,array<string>>"


def _newest(spark: SparkSession, base: str):
    try:
        return spark.read.schema(RECORD).parquet(f"{base}/published").orderBy(F.desc("version")).first()
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def published(spark: SparkSession, base: str) -> dict[str, list[str]]:
    """The folders of every published table; empty before the first publication."""
    record = _newest(spark, base)
    return dict(record.folders) if record else {}


def publish(spark: SparkSession, base: str, folders: dict[str, list[str]]) -> None:
    """Make ``folders`` the tables under ``base``; one writer at a time."""
    record = _newest(spark, base)
    version = record.version + 1 if record else 1
    spark.createDataFrame([(version, folders)], RECORD).coalesce(1).write.mode("append").parquet(f"{base}/published")


def read_published(spark: SparkSession, base: str, name: str) -> DataFrame:
    """The published table ``name``."""
    return spark.read.parquet(*published(spark, base)[name])
