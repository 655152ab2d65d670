"""Batch jobs and reports over the FIX log archive (table ``fix_lines``).

Every function takes the session and the folder holding the tables, reads what it
needs with a declared schema and returns the result as a DataFrame. The ``*_job``
functions also write their outputs under ``out_dir`` (default: a new folder under
the session's shared checkpoint folder) and return what they wrote.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fixtape.functions import fix
from fixtape.functions.values import digest, fix_time, to_bigint
from fixtape.operators import logs
from fixtape.session import configure, run_dir, table_path
from fixtape.sources.log_index import search_archive, update_index
from fixtape.sources.logs import log_scan
from fixtape.sources.sinks import message_sink, write_partitioned
from fixtape.sources.tables import read_table

# The busiest symbol of the sample archive; the search job's default needle.
DEFAULT_NEEDLE = "55=NEDUEUR"
DEFAULT_NEEDLES = ("connection lost", "sesión número", "262=REQ0")


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    configure(spark)
    return read_table(spark, tables_dir, "fix_lines")


def trade_date_of_file(file: F.Column) -> F.Column:
    """The ``yyyyMMdd`` trading day before ``.log`` in a log file name, or null."""
    digits = F.regexp_extract(file, r"([0-9]{8})\.log$", 1)
    return F.when(digits != "", F.try_to_timestamp(digits, F.lit("yyyyMMdd")).cast("date"))


# --- parse operators --------------------------------------------------------------------

def log_filter(spark: SparkSession, tables_dir: str, needle: str | None = DEFAULT_NEEDLE) -> DataFrame:
    """Raw lines containing ``needle``; columns line_id, file, value."""
    return logs.log_filter(_lines(spark, tables_dir), needle)


def fix_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted fields of every line: line_id, pos, tag, val."""
    return logs.fix_fields(_lines(spark, tables_dir))


def log_search_index(spark: SparkSession, tables_dir: str, needles: Sequence[str | None] = DEFAULT_NEEDLES,
                     index_dir: str | None = None) -> DataFrame:
    """Lines containing any of ``needles``, read only from files that can hold one. The
    index in ``index_dir`` is kept for later searches and takes up new files first."""
    archive = table_path(tables_dir, "fix_lines")
    index_dir = index_dir or run_dir(configure(spark), "log_search_index")
    update_index(spark, archive, index_dir)
    return search_archive(spark, archive, index_dir, needles)


def fix_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every line as a tag map: line_id, fields, fields_text."""
    return logs.fix_messages(_lines(spark, tables_dir).select("line_id", "value"))


def fix_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dropped non-empty tokens: line_id, pos, token, reason."""
    return logs.fix_rejects(_lines(spark, tables_dir))


def fix_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Header tags as typed columns, one row per line."""
    return logs.fix_columns(_lines(spark, tables_dir))


def fix_entries(spark: SparkSession, tables_dir: str, start_tag: str = "279",
                tags: tuple[str, ...] = ("269", "55", "270", "271", "273")) -> DataFrame:
    """Repeating-group entries: line_id, entry_pos, header, entry."""
    return logs.fix_entries(_lines(spark, tables_dir), start_tag, tags)


# --- reports ----------------------------------------------------------------------------

def fix_message_type_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return logs.message_type_counts(_lines(spark, tables_dir))


def fix_tag_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return logs.tag_profile(_lines(spark, tables_dir))


def fix_session_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return logs.session_summary(_lines(spark, tables_dir))


def fix_sequence_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    return logs.sequence_gaps(_lines(spark, tables_dir))


def fix_resend_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return logs.resend_duplicates(_lines(spark, tables_dir))


def fix_heartbeat_gaps(spark: SparkSession, tables_dir: str, threshold_seconds: float = 60.0) -> DataFrame:
    return logs.heartbeat_gaps(_lines(spark, tables_dir), threshold_seconds)


def fix_reject_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return logs.reject_summary(_lines(spark, tables_dir))


def fix_gateway_latency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How long messages take from their sender to the gateway (table ``session_log``)."""
    return logs.gateway_latency(read_table(configure(spark), tables_dir, "session_log"))


def fix_message_integrity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stated against counted body length and checksum of every message in the log."""
    return logs.message_integrity(_lines(spark, tables_dir))


def fix_gap_fill_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which lost messages were asked for again or skipped (table ``session_log``)."""
    return logs.gap_fill_requests(read_table(configure(spark), tables_dir, "session_log"))


def fix_log_book_updates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bid and ask entries of incremental refreshes as book updates."""
    return logs.log_book_updates(_lines(spark, tables_dir))


def fix_log_book_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Live levels rebuilt from the log's refreshes.

    Verbatim repeats of an earlier line of the file and 43=Y resends are skipped; the
    last update per level by (ts, line_id, entry_pos) sets its size.
    """
    lines = logs.parse_once(
        _lines(spark, tables_dir), F.col("line_id"), F.col("value"), digest(F.concat_ws("\n", "file", "value")).alias("copy_of"),
        F.try_element_at(fix.message_map(F.col("value")), F.lit(fix.POSS_DUP)).alias("_pd"))
    fresh = lines.filter(~F.coalesce(F.col("_pd") == "Y", F.lit(False)))
    upd = logs.log_book_updates(fresh, keep=("line_id", "copy_of"))
    upd = upd.filter(F.col("ts").isNotNull() & F.col("symbol").isNotNull()
                     & F.col("price").isNotNull() & F.col("qty").isNotNull())
    # A repeated line counts at its first place; only its digest is shuffled.
    upd = upd.groupBy("symbol", "side", "price", "ts", "entry_pos", "qty", "copy_of").agg(F.min("line_id").alias("line_id"))
    last = upd.groupBy("symbol", "side", "price").agg(
        F.max_by(F.struct("qty", "ts"), F.struct("ts", "line_id", "entry_pos")).alias("_l"))
    return (last.filter(F.col("_l.qty") > 0)
            .select("symbol", "side", "price", F.col("_l.qty").alias("qty"), F.col("_l.ts").alias("ts")))


# --- jobs -------------------------------------------------------------------------------

def fix_log_search_job(spark: SparkSession, tables_dir: str | None, needle: str | None = DEFAULT_NEEDLE,
                       out_dir: str | None = None, paths: str | Sequence[str] | None = None) -> DataFrame:
    """The log program end to end.

    Searches the stored lines of ``tables_dir`` or, with ``paths``, log files and
    folders of them, whose lines have no ids.

    Lines (with their file name) are filtered on the raw text first, so the
    ``contains`` test is pushed into the scan and only kept lines are parsed. The
    rendered messages are written as a text folder (``<out_dir>/messages``), one
    message per line, next to a Parquet copy with line ids (``<out_dir>/rows``); the
    returned DataFrame holds line_id (not for files), file and message.
    """
    out_dir = out_dir or run_dir(spark, "fix_log_search_job")
    lines = log_scan(configure(spark), paths) if paths else _lines(spark, tables_dir)
    found = logs.log_search(lines, needle)
    found = found.select(*(c for c in ("line_id", "file", "message") if c in found.columns))
    # Parse once: the kept lines are stored with their ids, and the text folder and the
    # returned rows are both read from that copy.
    found.write.mode("overwrite").parquet(f"{out_dir}/rows")
    stored = spark.read.schema(found.schema).parquet(f"{out_dir}/rows")
    message_sink(stored, f"{out_dir}/messages", fmt="text")
    return stored


ARCHIVE_SCHEMA = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("file", T.StringType()),
    T.StructField("msg_type", T.StringType()),
    T.StructField("seq_num", T.LongType()),
    T.StructField("sending_time", T.TimestampType()),
    T.StructField("fields", T.MapType(T.StringType(), T.StringType())),
    T.StructField("trade_date", T.DateType()),
])


def archive_messages(lines: DataFrame) -> DataFrame:
    """Parsed message rows with typed header fields and the file's trading day."""
    m = lines.select("line_id", "file", fix.message_map(F.col("value")).alias("fields"))

    def get(tag: str) -> F.Column:
        return F.try_element_at(F.col("fields"), F.lit(tag))

    return m.select(
        "line_id", "file", trade_date_of_file(F.col("file")).alias("trade_date"),
        get(fix.MSG_TYPE).alias("msg_type"), to_bigint(get(fix.SEQ_NUM)).alias("seq_num"),
        fix_time(get(fix.SENDING_TIME)).alias("sending_time"), "fields")


def fix_log_archive_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Parse every line into a stored message table and keep dropped tokens aside.

    Messages go to ``<out_dir>/messages`` and rejected tokens with their reason to
    ``<out_dir>/rejects``, both Parquet partitioned by ``trade_date``; a rerun replaces
    the dates it reads. Each date read has one reject row without a token, so that a
    date whose rejects are gone is replaced as well. Returns the stored messages.
    """
    out_dir = out_dir or run_dir(spark, "fix_log_archive_job")
    lines = _lines(spark, tables_dir)
    write_partitioned(archive_messages(lines), f"{out_dir}/messages", ["trade_date"])
    rejects = logs.fix_rejects(lines, keep=("line_id", "file")).withColumn(
        "trade_date", trade_date_of_file(F.col("file")))
    dates = lines.select(trade_date_of_file(F.col("file")).alias("trade_date")).distinct()
    write_partitioned(rejects.unionByName(dates, allowMissingColumns=True), f"{out_dir}/rejects", ["trade_date"])
    stored = spark.read.schema(ARCHIVE_SCHEMA).parquet(f"{out_dir}/messages")
    return stored.select("line_id", "file", "trade_date", "msg_type", "seq_num", "sending_time", "fields")


TICKS_SCHEMA = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("entry_pos", T.IntegerType()),
    T.StructField("file", T.StringType()),
    T.StructField("seq_num", T.LongType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("price", T.DecimalType(18, 8)),
    T.StructField("qty", T.DecimalType(18, 8)),
    T.StructField("trade_date", T.DateType()),
])


def fix_log_ticks_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Typed trades from incremental-refresh entries, written partitioned by the
    UTC date of the trade time. Returns the stored ticks."""
    out_dir = out_dir or run_dir(spark, "fix_log_ticks_job")
    ticks = logs.log_trades(_lines(spark, tables_dir), keep=("line_id", "file"))
    ticks = ticks.select("line_id", "entry_pos", "file", "seq_num", "ts", "symbol", "price", "qty",
                         F.to_date("ts").alias("trade_date"))
    write_partitioned(ticks, f"{out_dir}/ticks", ["trade_date"])
    stored = spark.read.schema(TICKS_SCHEMA).parquet(f"{out_dir}/ticks")
    return stored.drop("trade_date")
