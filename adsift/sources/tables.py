"""Stored tables of the workflow.

Each table lives at ``<root>/<name>.parquet`` (a file or a folder of files).
The request table is the largest; the ledgers hold one row per day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLES = (
    "url_requests", "payloads", "drop_files", "content_index", "task_messages",
    "creatives", "creative_days", "input_ledger", "return_ledger",
)


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one stored table by name from the folder ``root``."""
    return spark.read.parquet(table_path(root, name))


class Tables:
    """Lazy access to the stored tables under one folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name in TABLES:
            return read_table(self.spark, self.root, name)
        raise AttributeError(name)
