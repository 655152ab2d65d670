"""Session settings and shared scratch locations.

Every job calls :func:`configure` first. It pins the session time zone to UTC,
because bar buckets, trading dates and the FIX sending time are all defined in
UTC, and sets ``spark.sql.mapKeyDedupPolicy=LAST_WIN`` so that building a map from
a message whose tag repeats keeps the last value (the FIX parser's rule) instead of
failing, and lets JSON bodies repeat a key. Every other setting of the caller's session is left alone.
"""

from __future__ import annotations

import os
import re
import tempfile
import uuid

from pyspark.sql import SparkSession

_CHECKPOINT_KEY = "spark.checkpoint.dir"


def configure(spark: SparkSession) -> SparkSession:
    """Apply the session settings the jobs rely on and return the session."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.mapKeyDedupPolicy", "LAST_WIN")
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """Folder shared by all executors for checkpoints and intermediate tables.

    The cluster names it in ``spark.checkpoint.dir``; that setting is read from the
    session. Only when it is unset in a local session, as in tests, is a fresh local
    folder created and registered, so later calls in the session reuse it. On a cluster
    executors would each write to their own disk, so there it is an error.
    """
    configured = spark.conf.get(_CHECKPOINT_KEY, None)
    try:
        context = spark.sparkContext
    except Exception:
        context = None
    if not configured and context is not None:
        configured = context.getConf().get(_CHECKPOINT_KEY, None)
    if not configured:
        master = context.master if context is not None else spark.conf.get("spark.master", "")
        if not re.fullmatch(r"local(\[.*\])?", master):
            raise ValueError(f"set {_CHECKPOINT_KEY} to a folder that all executors of {master or 'the cluster'} share")
        configured = tempfile.mkdtemp(prefix="fixtape-")
        spark.conf.set(_CHECKPOINT_KEY, configured)
    if context is not None:
        context.setCheckpointDir(configured)
    return configured.rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A new folder under the shared folder for one run of ``job``'s outputs."""
    return f"{shared_dir(spark)}/fixtape-runs/{job}/{uuid.uuid4().hex}"


def table_path(tables_dir: str, name: str) -> str:
    """Location of a stored table: ``<tables_dir>/<name>.parquet``."""
    return os.path.join(tables_dir, f"{name}.parquet")
