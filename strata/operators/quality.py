"""Data-quality checks.  Each returns its violations (or a summary) as a
DataFrame, so checks run distributed and can be unioned into one report."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, functions as F


def duplicate_keys(df: DataFrame, keys: Sequence[str], count_col: str = "row_count") -> DataFrame:
    """Key values (nulls equal to each other) held by more than one row."""
    return (df.groupBy(*keys).agg(F.count(F.lit(1)).alias(count_col))
              .where(F.col(count_col) > 1))


def null_counts(df: DataFrame, table_name: str, columns: Sequence[str]) -> DataFrame:
    """(table_name, column_name, null_count, total_rows) for each column, in one pass."""
    agg = df.agg(F.count(F.lit(1)).alias("_total"),
                 *[F.count_if(F.col(c).isNull()).alias(f"_null_{i}") for i, c in enumerate(columns)])
    stacked = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"_null_{i}").alias("null_count"))
                        for i, c in enumerate(columns)])
    return (agg.select(F.lit(table_name).alias("table_name"), F.col("_total").alias("total_rows"),
                       F.inline(stacked))
               .select("table_name", "column_name", "null_count", "total_rows"))


def not_accepted_values(df: DataFrame, column: str, allowed: Sequence[str], count_col: str = "row_count",
                        value_col: str = "bad_value") -> DataFrame:
    """Distinct values outside ``allowed`` (exact match; nulls pass) with their row counts."""
    c = F.col(column)
    return (df.where(c.isNotNull() & ~c.isin(*allowed))
              .groupBy(c.cast("string").alias(value_col)).agg(F.count(F.lit(1)).alias(count_col)))


def below_minimum(df: DataFrame, column: str, min_value) -> DataFrame:
    """Rows whose value is below the minimum (nulls pass; equal passes)."""
    return df.where(F.col(column) < F.lit(min_value))


def orphans(child: DataFrame, child_col: str, parent: DataFrame, parent_col: str) -> DataFrame:
    """Child rows whose non-null key has no parent row.  A sort-merge anti join;
    adaptive execution splits a child partition swollen by one hot key."""
    keys = parent.select(F.col(parent_col).alias("_parent_key")).where(F.col("_parent_key").isNotNull())
    return (child.where(F.col(child_col).isNotNull())
                 .join(keys, F.col(child_col) == F.col("_parent_key"), "left_anti"))


def date_gaps(df: DataFrame, by: Sequence[str], date_col: str, out_col: str = "missing_date") -> DataFrame:
    """Days strictly between each group's first and last date with no row.

    The calendar is generated from each group's span (days, not rows), then
    anti-joined with the distinct days present."""
    dated = df.where(F.col(date_col).isNotNull())
    spans = dated.groupBy(*by).agg(F.min(date_col).alias("_lo"), F.max(date_col).alias("_hi"))
    calendar = (spans.where(F.datediff("_hi", "_lo") > 1)
                     .select(*by, F.explode(F.sequence(F.date_add("_lo", 1), F.date_sub("_hi", 1))).alias(out_col)))
    present = dated.select(*by, F.col(date_col).alias(out_col)).distinct()
    return calendar.join(present, [*by, out_col], "left_anti")


def date_coverage(df: DataFrame, by: Sequence[str], date_col: str, min_days: int) -> DataFrame:
    """First and last date, distinct dates, span in days and whether it meets ``min_days``."""
    g = df.groupBy(*by).agg(F.min(date_col).alias("first_date"), F.max(date_col).alias("last_date"),
                            F.countDistinct(date_col).alias("distinct_dates"))
    span = (F.datediff("last_date", "first_date") + 1).cast("int")
    return g.select(*by, "first_date", "last_date", "distinct_dates", span.alias("span_days"),
                    (span >= min_days).alias("meets_minimum"))
