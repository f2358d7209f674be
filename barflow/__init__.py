"""barflow: daily market bars, indicators and model data as Spark jobs.

Every job works on one long table keyed by ``(symbol, date)`` and runs for
all symbols at once.  Modules:

- ``barflow.sources``   table readers with declared schemas, the symbol
  universe, sinks (append, write-to-new-location) and a JDBC connector.
- ``barflow.functions`` column expressions shared by the jobs (canonical
  symbols, NaN handling, the trading calendar).
- ``barflow.operators`` DataFrame -> DataFrame transforms: ingest rules,
  indicators, quality reports, drift, forecasts and datasets.
- ``barflow.plans``     multi-step jobs that read and write tables, and one
  entry point per named query taking ``(spark, tables_dir)``.
- ``barflow.streaming`` Structured Streaming forms of the ingest and
  feature jobs.
"""

import sys

from pyspark import cloudpickle

# Functions that run in Python workers (grouped pandas steps, streaming
# state) are shipped by value, so executors need no installed copy of this
# package and a job runs the same from any working directory.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

__all__ = ["session", "schemas"]
