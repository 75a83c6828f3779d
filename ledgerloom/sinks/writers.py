"""Writers for the reshaped budget: per-month tables and database loads."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType
from pyspark.sql.utils import AnalysisException

from ledgerloom.functions.cleaning import safe_name

MONTH_FILE = "month_file"


def stored_months(df: DataFrame, path: str, names: list[str]) -> DataFrame | None:
    """The months called ``names`` that ``path`` holds, in the form of ``df``, or None before
    the first write. No other month's files are read."""
    schema = StructType([*df.schema, StructField(MONTH_FILE, StringType())])
    chosen = F.col(MONTH_FILE).isin(names)
    if "" in names:  # a folder name can't be empty, so Spark reads this one back as NULL
        chosen = chosen | F.col(MONTH_FILE).isNull()
    try:
        return df.sparkSession.read.schema(schema).parquet(path).where(chosen).select(*df.columns)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def check_labels(df: DataFrame, path: str, label: str = "month") -> list[str]:
    """The file names of the labels of ``df``; raises if two labels, or one of them and a
    stored one, would share one."""
    labels = df.select(label).where(F.col(label).isNotNull()).distinct()
    names = sorted({r[0] for r in labels.select(safe_name(label)).collect()})
    stored = stored_months(df, path, names)
    if stored is not None:
        labels = labels.union(stored.select(label).distinct())
    shared = (labels.groupBy(safe_name(label).alias("safe"))
              .agg(F.min(label).alias("a"), F.max(label).alias("b")).where("a != b").first())
    if shared:
        raise ValueError(f"month labels {shared.a!r} and {shared.b!r} share the file name {shared.safe!r}")
    return names


def write_by_month(df: DataFrame, path: str, label: str = "month") -> DataFrame:
    """Write one partition per non-NULL month label, replacing only those partitions.

    Partitions are named by the label's file-safe form; a collision fails before any
    file is written. A month's rows are gathered before the write, so its number of files
    follows its size. Returns the stored rows of this run's months.
    """
    names = check_labels(df, path, label)
    out = df.where(F.col(label).isNotNull()).withColumn(MONTH_FILE, safe_name(label))
    (out.hint("rebalance", MONTH_FILE).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy(MONTH_FILE).parquet(path))
    return stored_months(df, path, names)


def jdbc_load(df: DataFrame, url: str, table: str, properties: dict[str, str] | None = None,
              batch_size: int = 1000, num_partitions: int | None = None,
              mode: str = "append") -> None:
    """Load rows into a database table in batches of ``batch_size`` rows per statement.

    ``mode="overwrite"`` truncates the table and keeps its definition. Each partition
    writes in its own transaction, so a failed job can leave some partitions loaded:
    load a staging table and switch it in the database when that matters.
    """
    writer = (df.write.format("jdbc").option("url", url).option("dbtable", table)
              .option("batchsize", str(batch_size)).option("truncate", "true")
              .options(**(properties or {})).mode(mode))
    if num_partitions:
        writer = writer.option("numPartitions", str(num_partitions))
    writer.save()
