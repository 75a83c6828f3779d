"""Target table definitions from a column catalog (one row per target column).

The catalog is metadata with one row per column of a target table, so reading the
rules for one table onto the driver is bounded by that table's width, never by data.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class ColumnRule:
    ordinal_position: int
    column_name: str
    data_type: str
    max_length: int | None  # None: unlimited or not text
    nullable: bool


def target_schema(catalog: DataFrame) -> DataFrame:
    """Each catalog column with its Spark type, length limit and nullability."""
    t = F.lower(F.col("data_type"))
    spark_type = (
        F.when(t.isin("nvarchar", "varchar", "nchar", "char", "text", "ntext"), F.lit("string"))
        .when(t == "bigint", F.lit("bigint"))
        .when(t == "int", F.lit("int"))
        .when(t == "smallint", F.lit("smallint"))
        .when(t == "date", F.lit("date"))
        .when(t.isin("datetime2", "datetime"), F.lit("timestamp_ntz"))
        .when(t == "float", F.lit("double"))
        .when(t == "real", F.lit("float"))
        .when(t == "bit", F.lit("boolean"))
        .when(t.isin("decimal", "numeric"),
              F.format_string("decimal(%d,%d)", F.col("numeric_precision"), F.col("numeric_scale")))
    )
    max_len = F.col("character_maximum_length")
    return catalog.select(
        "table_name", "ordinal_position", "column_name", spark_type.alias("spark_type"),
        F.when(max_len != -1, max_len).alias("max_length"),
        (F.col("is_nullable") == "YES").alias("nullable"),
    )


def column_rules(catalog: DataFrame, table: str) -> list[ColumnRule]:
    """The definition of one target table, in ordinal order."""
    rows = (target_schema(catalog).where(F.col("table_name") == table)
            .orderBy("ordinal_position").collect())
    return [ColumnRule(r.ordinal_position, r.column_name, r.spark_type, r.max_length,
                       bool(r.nullable)) for r in rows]


def violation_checks(rules: list[ColumnRule], columns: list[str],
                     overflow: dict[str, F.Column] | None = None
                     ) -> list[tuple[ColumnRule, str, F.Column]]:
    """(rule, reason, failing condition) for every check a row can fail.

    Text longer than the column's limit is 'length', a number too large for a decimal
    column is 'overflow' (passed in per column, since it is judged on the source
    text), and a NULL in a NOT NULL column is 'null'.
    """
    overflow = overflow or {}
    checks = []
    present = set(columns)
    for rule in rules:
        if rule.column_name not in present:
            continue
        c = F.col(rule.column_name)
        if rule.max_length is not None and rule.data_type == "string":
            # A text has no more characters than bytes, whose number is known without a count.
            too_long = (F.octet_length(c) > rule.max_length) & (F.length(c) > rule.max_length)
            checks.append((rule, "length", F.coalesce(too_long, F.lit(False))))
        if rule.column_name in overflow:
            checks.append((rule, "overflow", overflow[rule.column_name]))
        if not rule.nullable:
            checks.append((rule, "null", c.isNull()))
    return checks


def reasons_column(checks: list[tuple[ColumnRule, str, F.Column]]) -> F.Column:
    """Array of 'reason:column' for every failed check, in ordinal order."""
    if not checks:
        return F.array().cast("array<string>")
    reasons = F.array_compact(F.array(*[
        F.when(cond, F.lit(f"{reason}:{rule.column_name}")) for rule, reason, cond in checks]))
    # Most rows break no rule and need no list put together.
    broken = reduce(or_, [cond for _, _, cond in checks])
    return F.when(broken, reasons).otherwise(F.array().cast("array<string>"))
