"""The keyed ratings table: replaying exports and merging new averages."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _is_header(df: DataFrame) -> F.Column:
    return (F.col("item_id") == F.lit("item_id")) & (
        F.col("average_rating") == F.lit("average_rating"))


def parse_rating(text: str | F.Column) -> F.Column:
    """Rating text to a double; '' (and anything unparsable) gives NULL."""
    text = F.col(text) if isinstance(text, str) else text
    return F.when(text == F.lit(""), F.lit(None).cast("double")).otherwise(
        text.try_cast("double"))


def replay_rating_exports(exports: DataFrame) -> DataFrame:
    """Apply export files in order; per item the last applied file wins.

    Files are ordered by ``exported_at`` then ``export_id``. ``max_by`` picks
    the winning row per item in one aggregation, so applying the same files
    again changes nothing. A NULL rating from a later file still replaces an
    older value.
    """
    rows = exports.where(~F.coalesce(_is_header(exports), F.lit(False)))
    order = F.struct("exported_at", "export_id")
    winner = F.max_by(F.struct(parse_rating("average_rating").alias("average_rating"),
                               F.col("export_id")), order)
    return (rows.groupBy("item_id").agg(winner.alias("w"))
            .select("item_id", F.col("w.average_rating").alias("average_rating"),
                    F.col("w.export_id").alias("export_id")))


def merge_ratings(old: DataFrame, new: DataFrame) -> DataFrame:
    """Replace or add whole rows by ``item_id``; keys absent from ``new`` stay."""
    kept = old.join(new.select("item_id"), "item_id", "left_anti")
    return kept.unionByName(new, allowMissingColumns=True)


def rating_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """What a merge does per item: kept, replaced or added."""
    o = old.select("item_id", F.col("average_rating").alias("old_rating"),
                   F.lit(True).alias("_in_old"))
    n = new.select("item_id", F.col("average_rating").alias("new_rating"),
                   F.lit(True).alias("_in_new"))
    both = o.join(n, "item_id", "full_outer")
    change = (F.when(F.col("_in_old") & F.col("_in_new"), F.lit("replaced"))
              .when(F.col("_in_old"), F.lit("kept")).otherwise(F.lit("added")))
    return both.select("item_id", change.alias("change"), "old_rating", "new_rating")
