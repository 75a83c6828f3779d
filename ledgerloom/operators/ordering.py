"""Running sums over ordered rows without pulling them into one task.

A window with no PARTITION BY moves every row to a single task. To number rows in a
global order, the jobs here only ever need running sums over small summary tables
(one row per file, or per label and file), but those still grow with the data, so
they are computed in slices:

1. the table is range-partitioned on its ordering, so slice i holds only keys that
   sort before those of slice i + 1, and cut from its lineage (checkpoint, or a
   written table) so every later read sees the same slices;
2. each slice computes running sums of its own rows;
3. one row per slice (and group) carries the slice total, and a running sum over
   those rows, bounded by the number of slices, gives each slice its offset.
"""

from __future__ import annotations

import uuid
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.session import shared_dir

SLICE = "_slice"


def stable(df: DataFrame) -> DataFrame:
    """Cut lineage so that recomputation cannot re-slice the rows differently."""
    spark = df.sparkSession
    if spark.sparkContext.getCheckpointDir():
        return df.checkpoint(eager=True)
    path = f"{shared_dir(spark).rstrip('/')}/ledgerloom/slices-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.parquet(path)


def one_per_key(rows: DataFrame, keys: list[str]) -> DataFrame:
    """One of the rows of each key (NULLs are equal).

    Rows are dealt out by key and put in order of a hash of it, which compares faster than
    texts that begin alike. An aggregate would sort by the texts and copy every column twice.
    """
    same = Window.partitionBy("_hash", *keys).orderBy(keys[-1])
    return (rows.repartition(*keys).withColumn("_hash", F.xxhash64(*keys))
            .withColumn("_copy", F.row_number().over(same)).where("_copy = 1").drop("_hash", "_copy"))


def last_values(rows: DataFrame, group: list[str], order: list[str], columns: list[str],
                own_row: bool = True, slices: int | None = None) -> DataFrame:
    """Put into ``columns`` the last value that is not NULL up to each row, in ``order``
    within the same ``group`` (columns without NULLs). Without ``own_row``, only earlier
    rows count.

    A group may hold most rows: it then spans several slices, and each slice takes the values
    that the ones before it end with. Only a slice's first group can have begun earlier, so
    there is at most one row of such values for each slice, and these are sent to all tasks.
    """
    n = slices or int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = stable(rows.repartitionByRange(n, *group, *order).withColumn(SLICE, F.spark_partition_id()))
    before = (Window.partitionBy(SLICE, *group).orderBy(*order)
              .rowsBetween(Window.unboundedPreceding, 0 if own_row else -1))
    place = F.struct(*order)
    ends = ranged.groupBy(SLICE, *group).agg(*[
        F.max_by(c, F.when(F.col(c).isNotNull(), place)).alias(c) for c in columns])
    earlier = Window.partitionBy(*group).orderBy(SLICE).rowsBetween(Window.unboundedPreceding, -1)
    carried = ends.select(SLICE, *group, *[F.last(c, ignorenulls=True).over(earlier).alias(f"_carried_{c}") for c in columns])
    carried = carried.where(reduce(or_, [F.col(f"_carried_{c}").isNotNull() for c in columns]))
    found = ranged.select(*[c for c in ranged.columns if c not in columns],
                          *[F.last(c, ignorenulls=True).over(before).alias(c) for c in columns])
    return (found.join(F.broadcast(carried), [SLICE, *group], "left")
            .select(*[F.coalesce(c, f"_carried_{c}").alias(c) if c in columns else F.col(c) for c in rows.columns]))


def running_offsets(counts: DataFrame, group: list[str], order: str, count: str,
                    slices: int | None = None) -> DataFrame:
    """Add ``offset`` (sum of ``count`` over rows earlier in ``order`` within the same
    ``group``) and ``group_total`` to every row of ``counts``.

    ``counts`` holds one row per (group, order) value, e.g. one row per file.
    """
    spark = counts.sparkSession
    n = slices or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = stable(counts.repartitionByRange(n, *group, order)
                    .withColumn(SLICE, F.spark_partition_id()))
    before = Window.partitionBy(SLICE, *group).orderBy(order).rowsBetween(
        Window.unboundedPreceding, -1)
    local = ranged.withColumn("_local", F.coalesce(F.sum(count).over(before), F.lit(0)))
    per_slice = ranged.groupBy(SLICE, *group).agg(F.sum(count).alias("_slice_total"))
    earlier = Window.partitionBy(*group).orderBy(SLICE).rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(*group)
    slice_offsets = per_slice.select(
        SLICE, *group,
        F.coalesce(F.sum("_slice_total").over(earlier), F.lit(0)).alias("_slice_offset"),
        F.sum("_slice_total").over(whole).alias("group_total"))
    return (local.join(slice_offsets, [SLICE, *group])
            .withColumn("offset", F.col("_local") + F.col("_slice_offset"))
            .drop(SLICE, "_local", "_slice_offset"))
