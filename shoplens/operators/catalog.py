"""Joining events to the item catalog and checking declared widths."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.functions import too_long, too_long_columns
from shoplens.sources.schemas import CATALOG_WIDTHS, RANKING_INPUT_WIDTH


def with_item_details(views: DataFrame, items: DataFrame) -> DataFrame:
    """Inner equi-join on exact ``item_id``; unknown and NULL ids vanish.

    A catalog item listed twice matches twice. The catalog is small and fixed
    in size, so adaptive execution broadcasts it after measuring it.
    """
    details = items.select("item_id", "title", "description", "category")
    return views.join(details, "item_id", "inner").select(
        *views.columns, "title", "description", "category")


def views_missing_catalog(views: DataFrame, items: DataFrame) -> DataFrame:
    """Views per item id that no catalog row matches; NULL ids form one row."""
    missing = views.join(items.select("item_id"), "item_id", "left_anti")
    return missing.groupBy("item_id").agg(F.count(F.lit(1)).alias("views_count"))


def conform_views(views: DataFrame, width: int = RANKING_INPUT_WIDTH) -> DataFrame:
    """Rename to the ranking input's names and flag over-wide text values.

    Values are never trimmed or cut; ``too_long`` marks a row with any of the
    four text columns over ``width`` characters.
    """
    texts = ["item_id", "user_ip", "device_type", "device_id"]
    flag = too_long(texts[0], width)
    for name in texts[1:]:
        flag = flag | too_long(name, width)
    return views.select(*texts, F.col("timestamp").alias("COL_timestamp"),
                        flag.alias("too_long"))


def conform_catalog(items: DataFrame, widths: dict[str, int] = CATALOG_WIDTHS) -> DataFrame:
    """Catalog rows unchanged plus ``too_long``: names of over-wide columns."""
    return items.select(*widths.keys(), too_long_columns(widths).alias("too_long"))
