"""Fixed schemas of the shop's data sets.

Readers always pass a schema, so no inference pass runs over the data and a
drifted field becomes NULL instead of silently changing a column's type.
"""

from pyspark.sql import types as T

_S = T.StringType()

# Views as the archive and the daily job read them (five columns).
VIEW_SCHEMA = T.StructType([
    T.StructField("item_id", _S),
    T.StructField("user_ip", _S),
    T.StructField("device_type", _S),
    T.StructField("device_id", _S),
    T.StructField("timestamp", T.TimestampType()),
])

# Views as the stream delivers them, with the arrival time.
VIEW_EVENT_SCHEMA = T.StructType(VIEW_SCHEMA.fields + [
    T.StructField("arrived_at", T.TimestampType()),
])

# Views decoded from delivery records, with the record's id.
RAW_VIEW_SCHEMA = T.StructType([T.StructField("record_id", _S), *VIEW_EVENT_SCHEMA.fields])

REVIEW_FIELDS = [
    T.StructField("review_title", _S),
    T.StructField("review_text", _S),
    T.StructField("review_stars", T.IntegerType()),
]

REVIEW_EVENT_SCHEMA = T.StructType(VIEW_EVENT_SCHEMA.fields + REVIEW_FIELDS)

VIEW_COLUMNS = [f.name for f in VIEW_SCHEMA.fields]
VIEW_EVENT_COLUMNS = [f.name for f in VIEW_EVENT_SCHEMA.fields]
REVIEW_EVENT_COLUMNS = [f.name for f in REVIEW_EVENT_SCHEMA.fields]

CATALOG_SCHEMA = T.StructType([
    T.StructField("item_id", _S),
    T.StructField("title", _S),
    T.StructField("description", _S),
    T.StructField("category", _S),
])

# Declared widths of the catalog table, in characters.
CATALOG_WIDTHS = {"item_id": 16, "title": 16, "description": 64, "category": 16}

# Declared width of each text column of the ranking input.
RANKING_INPUT_WIDTH = 16

CORPUS_SCHEMA = T.StructType([
    T.StructField("email", _S),
    T.StructField("label", T.IntegerType()),
])

BLOCKLIST_SCHEMA = T.StructType([
    T.StructField("user_ip", _S),
    T.StructField("expires_on", T.LongType()),
])

BLOCKLIST_LOG_SCHEMA = T.StructType(BLOCKLIST_SCHEMA.fields + [
    T.StructField("listed_at", T.TimestampType()),
])

RATINGS_CSV_SCHEMA = T.StructType([
    T.StructField("item_id", _S),
    T.StructField("average_rating", _S),
])

DELIVERY_RECORD_SCHEMA = T.StructType([
    T.StructField("record_id", _S),
    T.StructField("stream", _S),
    T.StructField("batch_id", T.LongType()),
    T.StructField("arrived_at", T.TimestampType()),
    T.StructField("data", _S),
])

# JSON payload of one delivery record. The timestamp is parsed separately
# from its "yyyy-MM-ddTHH:mm:ssZ" text.
RECORD_PAYLOAD_SCHEMA = T.StructType([
    T.StructField("item_id", _S),
    T.StructField("user_ip", _S),
    T.StructField("device_type", _S),
    T.StructField("device_id", _S),
    T.StructField("timestamp", _S),
    T.StructField("review_title", _S),
    T.StructField("review_text", _S),
    T.StructField("review_stars", T.IntegerType()),
])
