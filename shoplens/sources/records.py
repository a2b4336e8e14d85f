"""Decoding raw delivery records: base64 of one JSON object per record."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplens.sources.schemas import RECORD_PAYLOAD_SCHEMA

# Payload timestamps are written as "yyyy-MM-ddTHH:mm:ssZ" in UTC.
PAYLOAD_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ssXXX"

REVIEW_PAYLOAD_FIELDS = ("review_title", "review_text", "review_stars")


def _is_text(field: str) -> Column:
    """Whether a field of the parsed payload is a JSON string."""
    kind = F.schema_of_variant(F.try_variant_get(F.col("_payload_json"), f"$.{field}", "variant"))
    return F.coalesce(kind == F.lit("STRING"), F.lit(False))


def decode_records(records: DataFrame, payload_schema: T.StructType = RECORD_PAYLOAD_SCHEMA,
                   data_col: str = "data", text_fields: tuple[str, ...] = ()) -> DataFrame:
    """Add ``malformed`` and one typed column per payload field.

    ``malformed`` is true unless ``data`` is base64 of valid UTF-8 that holds
    exactly one JSON object; then every payload column is NULL. Otherwise each column
    takes the field of exactly the same (case-sensitive) name; a missing
    field, a JSON null or a value of the wrong JSON type gives NULL for that
    column only. All of it is built-in expressions evaluated per row, so bad
    records never fail a batch.

    With ``text_fields``, a boolean ``text_fields_ok`` is added: every listed
    field is present and holds a JSON string (not a number, object or null).
    """
    text = F.try_to_binary(F.col(data_col), F.lit("base64")).cast("string")
    decoded = (records.withColumn("_payload_text", text)
               .withColumn("_payload_json", F.try_parse_json(F.col("_payload_text"))))
    # The parser stops after the first value. Text with anything behind it can't be
    # both the only element of an array and the only field of an object.
    alone = (F.schema_of_variant(F.try_parse_json(F.concat(F.lit("["), "_payload_text", F.lit("]"))))
             .startswith("ARRAY<OBJECT")
             & F.try_parse_json(F.concat(F.lit('{"r":'), "_payload_text", F.lit("}"))).isNotNull())
    one_object = F.coalesce(
        F.is_valid_utf8("_payload_text") & alone
        & F.schema_of_variant(F.col("_payload_json")).startswith("OBJECT"), F.lit(False))
    typed = F.from_json(F.col("_payload_text"), payload_schema)
    decoded = (decoded.withColumn("malformed", ~one_object)
               .withColumn("_payload", typed))
    fields = []
    for field in payload_schema.fields:
        value = F.col(f"_payload.{field.name}")
        if isinstance(field.dataType, T.StringType):
            value = F.when(_is_text(field.name), value)
        if field.name == "timestamp":
            value = F.try_to_timestamp(value, F.lit(PAYLOAD_TIME_FORMAT))
        fields.append(F.when(~F.col("malformed"), value).alias(field.name))
    extra = []
    if text_fields:
        ok = F.lit(True)
        for name in text_fields:
            ok = ok & _is_text(name)
        extra.append(ok.alias("text_fields_ok"))
    return decoded.select(*[c for c in records.columns], "malformed", *fields, *extra)


def decode_delivery_records(records: DataFrame) -> DataFrame:
    """Typed view and review columns for every record; review columns only
    for records of the reviews stream."""
    decoded = decode_records(records)
    is_review = F.col("stream") == F.lit("reviews")
    for name in REVIEW_PAYLOAD_FIELDS:
        decoded = decoded.withColumn(name, F.when(is_review, F.col(name)))
    return decoded


def quarantine(decoded: DataFrame) -> DataFrame:
    """Malformed records with their raw payload, for later inspection."""
    return decoded.where(F.col("malformed")).select("record_id", "stream", "batch_id",
                                                     "arrived_at", "data")
