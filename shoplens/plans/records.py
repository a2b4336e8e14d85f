"""Jobs over raw delivery records (base64 JSON payloads)."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.operators import blocklist as bl, moderation
from shoplens.plans.blocking import REPORT_CLOCK_EPOCH
from shoplens.plans.reviews import trained_model
from shoplens.session import new_work_dir
from shoplens.sources import tables
from shoplens.sources.records import decode_delivery_records, decode_records, quarantine

DECODED_COLUMNS = ["record_id", "stream", "batch_id", "data", "malformed", "item_id",
                   "user_ip", "device_type", "device_id", "timestamp", "review_title",
                   "review_text", "review_stars"]
VERDICT_COLUMNS = ["record_id", "batch_id", "result", "reason", "data"]


def run_decode_delivery_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed columns for every delivery record; malformed ones are also
    written, raw, to a quarantine table."""
    decoded = decode_delivery_records(tables.delivery_records(spark, tables_dir))
    quarantine(decoded).write.mode("append").parquet(new_work_dir(spark, "quarantine"))
    return decoded.select(*DECODED_COLUMNS)


def _result(reason: Column) -> Column:
    return F.when(reason.isNull(), F.lit("Ok")).otherwise(F.lit("Dropped"))


def view_record_verdicts(records: DataFrame, blocklist: DataFrame,
                         now: Column | None = None) -> DataFrame:
    """Ok or Dropped for view records: malformed, else blocked IP.

    With ``now`` the blocklist in force at that moment decides; without it,
    the blocklist as it stood at each record's arrival.
    """
    decoded = decode_records(records, text_fields=("user_ip",))
    bad = F.col("malformed") | ~F.col("text_fields_ok")
    if now is None:
        tagged = bl.tag_blocked_at(decoded, blocklist, "arrived_at", flag="_blocked")
    else:
        tagged = bl.tag_blocked(decoded, bl.blocked_ips_at(blocklist, now), flag="_blocked")
    reason = (F.when(bad, F.lit(moderation.MALFORMED))
              .when(F.col("_blocked"), F.lit(moderation.BLOCKED_IP)))
    return tagged.select("record_id", "batch_id", _result(reason).alias("result"),
                         reason.alias("reason"), "data")


def run_filter_view_records(spark: SparkSession, tables_dir: str,
                            now_epoch: int = REPORT_CLOCK_EPOCH) -> DataFrame:
    """Verdict for every raw views record by the blocklist in force."""
    records = tables.delivery_records(spark, tables_dir).where(F.col("stream") == "views")
    return view_record_verdicts(records, tables.blocklist_log(spark, tables_dir),
                                F.timestamp_seconds(F.lit(now_epoch)))


def review_record_verdicts(records: DataFrame, blocklist: DataFrame, model: PipelineModel,
                           now: Column) -> DataFrame:
    """Ok or Dropped for review records: malformed, blocked IP, blank, spam."""
    decoded = decode_records(records, text_fields=("user_ip", "review_title", "review_text"))
    tagged = bl.tag_blocked(decoded, bl.blocked_ips_at(blocklist, now), flag="_blocked")
    malformed = F.col("malformed") | ~F.col("text_fields_ok")
    judged = moderation.with_verdicts(tagged, model, malformed, F.col("_blocked"))
    return judged.select("record_id", "batch_id", "result",
                         F.col("drop_reason").alias("reason"), "data")


def run_moderate_review_records(spark: SparkSession, tables_dir: str,
                                now_epoch: int = REPORT_CLOCK_EPOCH) -> DataFrame:
    """Verdict for every raw review record, reasons in order."""
    records = tables.delivery_records(spark, tables_dir).where(F.col("stream") == "reviews")
    return review_record_verdicts(records, tables.blocklist_log(spark, tables_dir),
                                  trained_model(spark, tables_dir),
                                  F.timestamp_seconds(F.lit(now_epoch)))
