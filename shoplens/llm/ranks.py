"""Gapless ranks of any number of rows, without gathering them in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.llm.storage import stored


def with_rank(rows: DataFrame, order: Sequence[Column], group: str | None = None) -> DataFrame:
    """Add ``rank``, from 0 in the given order, and ``size``, the number of rows ranked together.

    Each value of ``group`` is ranked by itself, NULL included. Rows are dealt
    out by range of group and order and numbered within their task; what the
    earlier tasks hold of the same group is then added. So a group that has most
    of the rows is spread over many tasks. Give an order that leaves only equal
    rows tied. Columns named ``rank``, ``size`` or like the inner ones are replaced.
    """
    keyed = rows.withColumn("_group", F.col(group) if group else F.lit(0))
    keys = [F.col("_group").asc_nulls_first(), *order]
    placed = stored(keyed.repartitionByRange(*keys).sortWithinPartitions(*keys)
                    .withColumn("_at", F.monotonically_increasing_id()), "ranked")
    task = F.shiftright("_at", 33)  # the upper bits of Spark's increasing ids
    spans = placed.groupBy(task.alias("_task"), F.col("_group").alias("_owner")).agg(
        F.min("_at").alias("_first"), F.count("*").alias("_count"))
    whole = Window.partitionBy("_owner")
    before = whole.orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    spans = spans.select("_task", "_owner", "_first", F.sum("_count").over(whole).alias("size"),
                         F.coalesce(F.sum("_count").over(before), F.lit(0)).alias("_before"))
    on = (task == spans["_task"]) & placed["_group"].eqNullSafe(spans["_owner"])
    return placed.drop("rank", "size").join(spans, on).withColumn(
        "rank", F.col("_before") + F.col("_at") - F.col("_first")).drop(
        "_group", "_at", "_task", "_owner", "_first", "_before")
