"""Reading the store's raw tables.

Each table is one Parquet dataset named after the table under a folder. Reads
are lazy; Spark pushes column pruning and filters down to the scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

STORE_TABLES = (
    "shop_orders", "order_lines", "products", "adjustments", "payments",
    "shipments", "returns", "processor_refunds", "touches", "survey_responses",
    "ad_insights", "app_users", "boards", "budgets", "chat_messages", "warehouse_receipts",
)


def table_path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Scan one raw table from a folder of Parquet datasets."""
    return spark.read.parquet(table_path(folder, name))


class Store:
    """Lazy accessor for the raw tables under one folder: ``Store(spark, path).orders``."""

    _aliases = {"orders": "shop_orders", "lines": "order_lines", "surveys": "survey_responses",
                "ads": "ad_insights", "refund_feed": "processor_refunds"}

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def __getattr__(self, item: str) -> DataFrame:
        name = self._aliases.get(item, item)
        if name not in STORE_TABLES:
            raise AttributeError(item)
        return read_table(self.spark, self.folder, name)
