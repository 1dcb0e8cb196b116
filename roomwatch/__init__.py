"""roomwatch: building-sensor alerting and telemetry analytics on Apache Spark.

Readings arrive as broker records (key and value bytes plus topic, partition,
offset and broker time).  The library decodes them, averages them over
event-time windows, matches the averages against a rule file, raises
per-reading threshold alerts, routes alerts to per-site topics and reports on
the health of the feed.  Every transformation is a DataFrame-to-DataFrame
function built from Spark's own expressions, so the same code runs on batch
tables and on Structured Streaming.

Layout:

* ``sources``   -- reading broker records, rule files and tables.
* ``functions`` -- column expressions: JSON decoding and encoding, time math,
  strict number parsing.
* ``operators`` -- DataFrame operators: decoding, windows, rule matching,
  thresholds, quality reports, per-sensor sequences, approximate summaries,
  published-alert analysis and models.
* ``plans``     -- named batch jobs that read a folder of tables and return a
  result DataFrame.
* ``streaming`` -- Structured Streaming jobs with checkpoints and sinks.
"""

__version__ = "0.1.0"

import sys as _sys

from pyspark import cloudpickle as _cloudpickle

# Ship this package's functions to Python workers by value, so pandas
# functions run on executors that do not have the package installed.
_cloudpickle.register_pickle_by_value(_sys.modules[__name__])
