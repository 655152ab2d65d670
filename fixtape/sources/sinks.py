"""Writers for job outputs.

Partitioned outputs use dynamic partition overwrite: rerunning a job replaces
exactly the partitions it produces again and leaves the others, so a rerun never
duplicates rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Keeps microseconds in JSON output; Spark's default pattern stops at milliseconds.
JSON_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def write_partitioned(df: DataFrame, path: str, partition_by: Sequence[str], fmt: str = "parquet",
                      **options: str) -> None:
    """Overwrite the partitions of ``path`` present in ``df``; keep the rest."""
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .options(**options).partitionBy(*partition_by).format(fmt).save(path))


def message_sink(messages: DataFrame, path: str, fmt: str = "text") -> None:
    """Store parsed messages.

    ``text`` writes one ``{tag=value, ...}`` line per message (column ``message`` or
    ``fields_text``, else rendered from ``fields``); ``parquet`` stores the DataFrame.
    """
    if fmt == "parquet":
        messages.write.mode("overwrite").parquet(path)
        return
    if "message" in messages.columns:
        text = F.col("message")
    elif "fields_text" in messages.columns:
        text = F.col("fields_text")
    else:
        entries = F.array_sort(F.map_entries(F.col("fields")))
        text = F.concat(F.lit("{"), F.array_join(
            F.transform(entries, lambda e: F.concat(e["key"], F.lit("="), e["value"])), ", "), F.lit("}"))
    messages.select(text.alias("value")).write.mode("overwrite").text(path)


def response_sink(responses: DataFrame, path: str) -> None:
    """Store responses as JSON lines partitioned by ``endpoint`` and ``fetch_date``,
    with microsecond ``fetched_at``; bodies are kept as text, unchanged."""
    write_partitioned(responses, path, ["endpoint", "fetch_date"], fmt="json",
                      timestampFormat=JSON_TIMESTAMP_FORMAT)
