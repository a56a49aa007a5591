"""diamondlake: lakehouse analytics for sports and venue data on Apache Spark.

Every public function takes and returns Spark DataFrames (or runs a Spark
job that writes a table), so the same code runs on a laptop and on a large
cluster. Sub-packages:

* ``functions``  column expressions (codes, time, geo, names, money, keys)
* ``operators``  reusable DataFrame operators (dedup, upsert, quality rules,
  profiles, drift statistics, spatial joins, vector search, text chunks)
* ``sources``    table reads and versioned table writes
* ``streaming``  incremental ingest and upsert jobs (run-to-completion streams)
* ``plans``      the named jobs and marts, one function per query
"""

__version__ = "0.1.0"

import sys as _sys

from pyspark import cloudpickle as _cloudpickle

# Pandas UDFs and per-partition helpers are defined in this package.  Pickling
# the package's functions and classes by value ships them to the Python
# workers with each task, so executors need pyspark, numpy and pandas but not
# an installed copy of this package.
_cloudpickle.register_pickle_by_value(_sys.modules[__name__])
