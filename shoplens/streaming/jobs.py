"""Streaming jobs: filtering, moderation, archiving, rankings and alerts.

Layout of a deployment (every folder below the shared checkpoint root):

* A first hop reads the raw stream and, in ``foreachBatch``, re-reads the
  blocklist as it is at that moment, judges each row at its own arrival time,
  and writes the kept rows of batch N to ``handoff/microbatch=N``. A static
  blocklist joined to a running stream would never see entries added later;
  re-reading per batch makes new entries apply without a restart.
* Downstream queries (archive, rankings) stream from the hand-off folder,
  each with its own checkpoint, so they restart independently.
* Rankings and alerts are written per batch id as well, so a replayed batch
  after a failure overwrites nothing and adds nothing.

Every ``start_*`` function returns the started ``StreamingQuery``; pass
``available_now=True`` to process what is there and stop.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from shoplens.operators import blocklist as bl, moderation, ranking
from shoplens.operators.catalog import with_item_details
from shoplens.sinks.files import read_blocklist, with_hour_folders
from shoplens.sources.files import ARCHIVE_TIME_FORMAT
from shoplens.sources.records import decode_records
from shoplens.sources.schemas import RAW_VIEW_SCHEMA, REVIEW_EVENT_COLUMNS, VIEW_COLUMNS, VIEW_EVENT_COLUMNS
from shoplens.streaming.batches import ensure_folder, write_batch_once
from shoplens.streaming.windows import completed_windows

RANKING_SCHEMA = T.StructType([
    T.StructField("window_start", T.TimestampType()),
    T.StructField("rank", T.IntegerType()),
    T.StructField("key", T.StringType()),
    T.StructField("views_count", T.LongType()),
])

ALERT_SCHEMA = T.StructType([
    T.StructField("window_start", T.TimestampType()),
    T.StructField("top_10_views_count", T.LongType()),
    T.StructField("message", T.StringType()),
])

VERDICT_SCHEMA = T.StructType([
    T.StructField("record_id", T.StringType()),
    T.StructField("batch_id", T.LongType()),
    T.StructField("result", T.StringType()),
    T.StructField("reason", T.StringType()),
    T.StructField("data", T.StringType()),
    T.StructField("arrived_at", T.TimestampType()),
])


def _start(df_writer, checkpoint: str, available_now: bool,
           interval: str = "10 seconds") -> StreamingQuery:
    writer = df_writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime=interval)
    return writer.start()


def read_handoff(spark: SparkSession, handoff: str, schema: T.StructType) -> DataFrame:
    """Stream the rows that a first hop writes to ``handoff``.

    The per-batch folders are read as plain nested folders, not as partition
    columns, so the schema is the declared one whether the consumer starts
    before or after the first batch lands.
    """
    ensure_folder(spark, handoff)
    return (spark.readStream.schema(schema).option("recursiveFileLookup", "true")
            .parquet(handoff).select(*schema.fieldNames()))


def start_view_filter(views: DataFrame, blocklist_path: str, handoff: str, checkpoint: str,
                      available_now: bool = False, interval: str = "10 seconds") -> StreamingQuery:
    """First hop for views: drop views whose IP is blocked at their arrival."""
    def filter_batch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        blocklist = read_blocklist(spark, blocklist_path)
        kept = bl.drop_blocked_at(batch, blocklist, "arrived_at")
        write_batch_once(kept.select(*VIEW_EVENT_COLUMNS), handoff, batch_id)

    return _start(views.writeStream.foreachBatch(filter_batch), checkpoint, available_now, interval)


def start_archive(spark: SparkSession, handoff: str, schema: T.StructType, archive: str,
                  checkpoint: str, available_now: bool = False,
                  interval: str = "10 seconds") -> StreamingQuery:
    """Archive hand-off rows as JSON lines, gzipped, in UTC year/month/day/hour folders.

    The file sink records committed files in its own log, so the archive
    holds every row exactly once across restarts. NULL-time rows go to the
    folders of a NULL partition value.
    """
    rows = read_handoff(spark, handoff, schema)
    writer = (with_hour_folders(rows).writeStream.format("json")
              .option("path", archive).option("timestampFormat", ARCHIVE_TIME_FORMAT).option("compression", "gzip")
              .partitionBy("year", "month", "day", "hour").outputMode("append"))
    return _start(writer, checkpoint, available_now, interval)


def all_events(views: DataFrame, reviews: DataFrame) -> DataFrame:
    """Views and reviews as one table; ``stream`` says which, and views have no review fields."""
    def named(events: DataFrame, name: str) -> DataFrame:
        return events.select(F.lit(name).alias("stream"), *events.columns)

    return named(reviews, "reviews").unionByName(named(views, "views"), allowMissingColumns=True)


def start_event_store(events: DataFrame, path: str, checkpoint: str,
                      available_now: bool = False) -> StreamingQuery:
    """Store events as typed Parquet rows, each once, whatever restarts."""
    return _start(events.writeStream.format("parquet").option("path", path).outputMode("append"),
                  checkpoint, available_now)


def read_archive_rows(spark: SparkSession, archive: str, schema: T.StructType) -> DataFrame:
    """Rows of a streamed archive (through the sink's log of committed files)."""
    return (spark.read.schema(schema).option("timestampFormat", ARCHIVE_TIME_FORMAT)
            .json(archive).select(*schema.fieldNames()))


def start_review_moderation(reviews: DataFrame, blocklist_path: str, model: PipelineModel,
                            handoff: str, rejected: str, checkpoint: str,
                            available_now: bool = False) -> StreamingQuery:
    """First hop for reviews: malformed, blocked at arrival, blank, spam.

    The model is loaded once by the caller and used for every batch. Accepted
    reviews go to ``handoff``; dropped ones, with their reason, to
    ``rejected``.
    """
    def moderate_batch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        blocklist = read_blocklist(spark, blocklist_path)
        tagged = bl.tag_blocked_at(batch, blocklist, "arrived_at", flag="_blocked")
        judged = moderation.with_verdicts(tagged, model, moderation.review_malformed(),
                                          F.col("_blocked")).drop("_blocked").persist()
        try:
            write_batch_once(judged.where(F.col("drop_reason").isNull())
                             .select(*REVIEW_EVENT_COLUMNS), handoff, batch_id)
            write_batch_once(judged.where(F.col("drop_reason").isNotNull())
                             .select(*REVIEW_EVENT_COLUMNS, "drop_reason"), rejected, batch_id)
        finally:
            judged.unpersist()

    return _start(reviews.writeStream.foreachBatch(moderate_batch), checkpoint, available_now)


def start_record_verdicts(records: DataFrame, blocklist_path: str, verdicts: str,
                          handoff: str, checkpoint: str,
                          available_now: bool = False) -> StreamingQuery:
    """Ok/Dropped for raw view records, judged at each record's arrival.

    Verdicts go to ``verdicts``; the decoded Ok records, as typed views, go
    to ``handoff`` for the archive and ranking jobs.
    """
    def judge_batch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        blocklist = read_blocklist(spark, blocklist_path)
        decoded = decode_records(batch, text_fields=("user_ip",))
        tagged = bl.tag_blocked_at(decoded, blocklist, "arrived_at", flag="_blocked")
        reason = (F.when(F.col("malformed") | ~F.col("text_fields_ok"),
                         F.lit(moderation.MALFORMED))
                  .when(F.col("_blocked"), F.lit(moderation.BLOCKED_IP)))
        judged = tagged.withColumn("reason", reason).withColumn(
            "result", F.when(F.col("reason").isNull(), F.lit("Ok")).otherwise(F.lit("Dropped")))
        judged = judged.persist()
        try:
            write_batch_once(judged.select(*VERDICT_SCHEMA.fieldNames()), verdicts, batch_id)
            write_batch_once(judged.where(F.col("result") == "Ok")
                             .select(*VIEW_EVENT_COLUMNS), handoff, batch_id)
        finally:
            judged.unpersist()

    return _start(records.writeStream.foreachBatch(judge_batch), checkpoint, available_now)


def first_deliveries(records: DataFrame) -> DataFrame:
    """Readable raw view records as typed views, grouped by record id, for update mode.

    A row holds the first delivery by arrival and batch. A record delivered
    again comes out again, with ``repeated`` set. Every micro-batch has one
    clock, so a record is new as long as it was seen at one clock only. The state
    holds each record once and never expires; on a large stream keep it in
    RocksDB (``spark.sql.streaming.stateStore.providerClass``).
    """
    views = decode_records(records, text_fields=("user_ip",)).where(~F.col("malformed") & F.col("text_fields_ok"))
    first = F.min(F.struct("arrived_at", "batch_id", *VIEW_COLUMNS))
    return (views.withColumn("_clock", F.current_timestamp()).groupBy("record_id")
            .agg(first.alias("first"), (F.min("_clock") < F.max("_clock")).alias("repeated"))
            .select("record_id", *[f"first.{name}" for name in VIEW_COLUMNS], "first.arrived_at", "repeated"))


def start_raw_view_filter(records: DataFrame, blocklist_path: str, handoff: str, checkpoint: str,
                          available_now: bool = False) -> StreamingQuery:
    """First hop for raw records: each view once, unless its IP is blocked at its first delivery."""
    def filter_batch(batch: DataFrame, batch_id: int) -> None:
        blocklist = read_blocklist(batch.sparkSession, blocklist_path)
        kept = bl.drop_blocked_at(batch.where(~F.col("repeated")), blocklist, "arrived_at")
        write_batch_once(kept.select(*RAW_VIEW_SCHEMA.fieldNames()), handoff, batch_id)

    return _start(first_deliveries(records).writeStream.outputMode("update").foreachBatch(filter_batch),
                  checkpoint, available_now)


def start_record_quarantine(records: DataFrame, path: str, checkpoint: str,
                            available_now: bool = False) -> StreamingQuery:
    """Set aside records that don't decode or have no IP as text, with their raw data."""
    decoded = decode_records(records, text_fields=("user_ip",))
    unreadable = decoded.where(F.col("malformed") | ~F.col("text_fields_ok")).select(*records.columns)
    return _start(unreadable.writeStream.format("parquet").option("path", path).outputMode("append"),
                  checkpoint, available_now)


def start_top_k(views: DataFrame, key: str, rankings: str, checkpoint: str,
                alerts: str | None = None, k: int = ranking.DEFAULT_K,
                threshold: int = ranking.DEFAULT_ALERT_THRESHOLD,
                available_now: bool = False, interval: str = "10 seconds") -> StreamingQuery:
    """Rank each complete window's top ``k`` keys; optionally raise alerts.

    Next to ``rankings``, the folder ``<rankings>-state`` keeps the counts of
    open windows, and ``<rankings>-late`` those of views that came after
    their window was published.
    """
    root = rankings.rstrip("/")

    def publish(batch: DataFrame, batch_id: int) -> None:
        counts = completed_windows(batch, batch_id, key, f"{root}-state", f"{root}-late")
        ranked = ranking.rank_per_window(counts, "key", k).persist()
        try:
            write_batch_once(ranked, root, batch_id, fmt="json")
            if alerts is not None:
                fired = ranking.popularity_alerts(ranked, threshold)
                write_batch_once(fired.withColumn("message", ranking.alert_message()), alerts,
                                 batch_id, fmt="json")
        finally:
            ranked.unpersist()

    return _start(views.writeStream.foreachBatch(publish), checkpoint, available_now, interval)


def category_views(views: DataFrame, items: DataFrame) -> DataFrame:
    """Views joined to the static catalog; NULL categories left out.

    The catalog is a fixed-size static table, broadcast to the stream.
    """
    joined = with_item_details(views, items)
    return joined.where(F.col("category").isNotNull())


def read_rankings(spark: SparkSession, root: str, key_name: str) -> DataFrame:
    """All windows ranked so far, with the key column renamed."""
    from shoplens.streaming.batches import read_batches

    rows = read_batches(spark, root, RANKING_SCHEMA, fmt="json")
    return rows.select("window_start", "rank", F.col("key").alias(key_name), "views_count")


def read_alerts(spark: SparkSession, root: str) -> DataFrame:
    from shoplens.streaming.batches import read_batches

    return read_batches(spark, root, ALERT_SCHEMA, fmt="json")


def start_ingest_views(spark: SparkSession, views: DataFrame, blocklist_path: str,
                       root: str, interval: str = "10 seconds") -> list[StreamingQuery]:
    """Views pipeline: live-blocklist filter, then the hour-folder archive.

    Folders below ``root``: ``handoff``, ``archive`` and one checkpoint per query.
    """
    from shoplens.sources.schemas import VIEW_EVENT_SCHEMA

    return [
        start_view_filter(views, blocklist_path, f"{root}/handoff", f"{root}/ck-filter",
                          interval=interval),
        start_archive(spark, f"{root}/handoff", VIEW_EVENT_SCHEMA, f"{root}/archive",
                      f"{root}/ck-archive", interval=interval),
    ]


def start_ingest_reviews(spark: SparkSession, reviews: DataFrame, blocklist_path: str,
                         model_path: str, root: str) -> list[StreamingQuery]:
    """Reviews pipeline: moderation with the saved model, then the archive.

    The model is loaded once here and serves every micro-batch of this run.
    Dropped reviews and their reasons go to ``root/rejected``.
    """
    from shoplens.operators.spam import load_model
    from shoplens.sources.schemas import REVIEW_EVENT_SCHEMA

    model = load_model(model_path)
    return [
        start_review_moderation(reviews, blocklist_path, model, f"{root}/handoff",
                                f"{root}/rejected", f"{root}/ck-moderate"),
        start_archive(spark, f"{root}/handoff", REVIEW_EVENT_SCHEMA, f"{root}/archive",
                      f"{root}/ck-archive"),
    ]


def start_monitor_trends(spark: SparkSession, views: DataFrame, blocklist_path: str,
                         items: DataFrame, root: str,
                         interval: str = "60 seconds") -> list[StreamingQuery]:
    """Trend monitoring: filter views, then rank items (with alerts) and
    categories per minute from the filtered hand-off, each query with its own
    checkpoint so they restart independently. Rankings are delivered every
    ``interval``.
    """
    from shoplens.sources.schemas import VIEW_EVENT_SCHEMA

    handoff = ensure_folder(spark, f"{root}/handoff")
    filtering = start_view_filter(views, blocklist_path, handoff, f"{root}/ck-filter")
    clean = read_handoff(spark, handoff, VIEW_EVENT_SCHEMA)
    items_query = start_top_k(clean, "item_id", f"{root}/top-items", f"{root}/ck-items",
                              alerts=f"{root}/alerts", interval=interval)
    categories = category_views(read_handoff(spark, handoff, VIEW_EVENT_SCHEMA), items)
    categories_query = start_top_k(categories, "category", f"{root}/top-categories",
                                   f"{root}/ck-categories", interval=interval)
    return [filtering, items_query, categories_query]
