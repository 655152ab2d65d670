"""fixtape: Spark jobs for FIX message logs and exchange market data.

The package is organised by role:

* ``functions``  column expressions (FIX token parsing, strict number and time
  parsing, time buckets, JSON checks) that stay inside Spark's JVM.
* ``sources``    readers for log files, the response archive and the stored tables,
  plus the sinks that write results.
* ``operators``  DataFrame-to-DataFrame building blocks (parse, filter, aggregate,
  rank, as-of match) that never collect data to the driver.
* ``plans``      the batch jobs and reports: each reads its tables from a folder,
  runs operators and returns (and where needed writes) the result.
* ``streaming``  the same logic as Structured Streaming queries with checkpoints,
  watermarks and idempotent sinks.
"""

from fixtape.session import configure

__all__ = ["configure"]
