"""Reading the input and stored tables from a folder of Parquet datasets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Tables the budget and ledger jobs read, each stored as <folder>/<name>.parquet.
TABLES = ("budget_grid", "monthly_grid", "expense_sheet", "expense",
          "ledger_export", "ledger", "column_catalog")


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def load(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Lazily scan one table; filters and projections reach the Parquet reader."""
    return spark.read.parquet(table_path(folder, name))
