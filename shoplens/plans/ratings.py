"""Publishing average ratings: CSV exports and the keyed ratings table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.operators import ratings, reports
from shoplens.session import new_work_dir
from shoplens.sinks.files import export_csv, read_latest_version, write_version
from shoplens.sources import tables
from shoplens.sources.files import watch_results
from shoplens.sources.schemas import RATINGS_CSV_SCHEMA


REPLAYED_EXPORTS_CTE = """
replayed AS (
  SELECT item_id,
         CASE WHEN average_rating = '' THEN NULL
              ELSE TRY_CAST(average_rating AS DOUBLE) END AS average_rating,
         export_id,
         row_number() OVER (PARTITION BY item_id
                            ORDER BY exported_at DESC, export_id DESC) AS newest
  FROM rating_exports
  WHERE NOT (item_id = 'item_id' AND average_rating = 'average_rating'))
"""

def read_exported_csv(spark: SparkSession, prefix: str) -> DataFrame:
    """Exported rating files read back as text fields (empty stays '')."""
    return (spark.read.schema(RATINGS_CSV_SCHEMA).option("header", "true")
            .option("nullValue", "\u0000").option("emptyValue", "")
            .option("multiLine", "true").option("escape", '"').csv(prefix))


def run_export_ratings_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export the average ratings as CSV under a results folder; read back."""
    prefix = new_work_dir(spark, "rating-results")
    averages = reports.average_ratings(tables.review_events(spark, tables_dir))
    export_csv(averages, prefix)
    return read_exported_csv(spark, prefix)


EXPORT_RATINGS_CSV_SQL = """
SELECT item_id, coalesce(CAST(avg(review_stars) AS VARCHAR), '') AS average_rating
FROM review_events GROUP BY item_id
"""


def new_averages(reviews: DataFrame) -> DataFrame:
    return reports.average_ratings(reviews, skip_null_items=True)


def merge_exports_into_table(spark: SparkSession, prefix: str, table: str,
                             checkpoint: str) -> None:
    """Merge every CSV file that appeared under ``prefix`` since the last run.

    The folder is watched with a file stream: each new file is picked up once
    (the checkpoint remembers which), and a run with no new files leaves the
    table untouched. Each micro-batch writes a new table version; within a
    batch an item takes its value from the last file that has it, by time of
    writing and name. ``export_file`` says which one that was.
    """
    def merge(batch: DataFrame, batch_id: int) -> None:
        rows = batch.where(~((F.col("item_id") == "item_id")
                             & (F.col("average_rating") == "average_rating")))
        file = F.struct("_metadata.file_modification_time", "_metadata.file_name")
        new = rows.withColumn("file", file).groupBy("item_id").agg(
            F.max_by(F.struct(ratings.parse_rating("average_rating").alias("average_rating"),
                              F.col("file.file_name").alias("export_file")), "file").alias("last")
        ).select("item_id", "last.*")
        old = read_latest_version(spark, table)
        merged = new if old is None else ratings.merge_ratings(old, new)
        write_version(merged, table)

    stream = watch_results(spark, prefix, RATINGS_CSV_SCHEMA)
    query = (stream.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()


def publish_ratings(spark: SparkSession, reviews: DataFrame, table: str, prefix: str,
                    checkpoint: str) -> DataFrame:
    """Recompute averages, export them as CSV, merge the new files by item.

    Returns the newest version of the keyed table.
    """
    export_csv(new_averages(reviews), prefix)
    merge_exports_into_table(spark, prefix, table, checkpoint)
    return read_latest_version(spark, table).select("item_id", "average_rating")


def run_publish_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish new averages on top of the table rebuilt from earlier exports."""
    work = new_work_dir(spark, "publish-ratings")
    table = f"{work}/ratings-table"
    initial = ratings.replay_rating_exports(tables.rating_exports(spark, tables_dir))
    write_version(initial.select("item_id", "average_rating"), table)
    return publish_ratings(spark, tables.review_events(spark, tables_dir), table,
                           f"{work}/results", f"{work}/checkpoint")


_OLD_TABLE_CTE = f"""
{REPLAYED_EXPORTS_CTE},
old AS (SELECT item_id, average_rating FROM replayed WHERE newest = 1),
new AS (
  SELECT item_id, avg(review_stars) AS average_rating FROM review_events
  WHERE item_id IS NOT NULL GROUP BY item_id)
"""

PUBLISH_RATINGS_SQL = f"""
WITH {_OLD_TABLE_CTE}
SELECT * FROM new
UNION ALL
SELECT * FROM old WHERE item_id NOT IN (SELECT item_id FROM new)
"""


def run_rating_upsert_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per item, whether a publish keeps, replaces or adds its rating."""
    old = ratings.replay_rating_exports(tables.rating_exports(spark, tables_dir))
    new = new_averages(tables.review_events(spark, tables_dir))
    return ratings.rating_changes(old, new)


RATING_UPSERT_CHANGES_SQL = f"""
WITH {_OLD_TABLE_CTE}
SELECT coalesce(o.item_id, n.item_id) AS item_id,
       CASE WHEN o.item_id IS NOT NULL AND n.item_id IS NOT NULL THEN 'replaced'
            WHEN o.item_id IS NOT NULL THEN 'kept' ELSE 'added' END AS change,
       o.average_rating AS old_rating, n.average_rating AS new_rating
FROM old o FULL OUTER JOIN new n ON o.item_id = n.item_id
"""
