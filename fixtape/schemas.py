"""Declared schemas of the stored inputs.

Jobs read with these schemas instead of inferring them, so a file with an extra or
retyped column fails loudly instead of silently changing a result.
"""

from pyspark.sql import types as T

PRICE = T.DecimalType(18, 8)

FIX_LINES = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("file", T.StringType()),
    T.StructField("value", T.StringType()),
])

API_RESPONSES = T.StructType([
    T.StructField("response_id", T.LongType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("endpoint", T.StringType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("bar_interval", T.StringType()),
    T.StructField("request_limit", T.IntegerType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("body", T.StringType()),
])

TRADE_TICKS = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("price", PRICE),
    T.StructField("qty", PRICE),
    T.StructField("aggressor", T.StringType()),
])

BOOK_EVENTS = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("side", T.StringType()),
    T.StructField("price", PRICE),
    T.StructField("qty", PRICE),
])

# The columns a message bus source delivers for each record.
FEED_RECORDS = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
])

# The gateway's own log of its FIX sessions, in both directions.
SESSION_LOG = T.StructType([
    T.StructField("entry_id", T.LongType()),
    T.StructField("session", T.StringType()),
    T.StructField("logged_at", T.TimestampType()),
    T.StructField("direction", T.StringType()),
    T.StructField("value", T.StringType()),
])

TABLES = {
    "session_log": SESSION_LOG,
    "fix_lines": FIX_LINES,
    "api_responses": API_RESPONSES,
    "trade_ticks": TRADE_TICKS,
    "book_events": BOOK_EVENTS,
    "feed_records": FEED_RECORDS,
}
