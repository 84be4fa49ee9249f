"""dashprep: the data side of an operations dashboard, built on Spark DataFrames.

The package turns raw, messy tables into the small, exact tables that a
dashboard draws: cleaned records, summaries, time series, chart data and
panel figures.  Every operator is a plain function from DataFrames to a
DataFrame, so plans compose with ``DataFrame.transform`` and Catalyst sees
the whole query.

Subpackages:

* ``sources``   - reading and writing tables (Parquet, CSV, JSON lines).
* ``functions`` - column expressions (text cleaning, fare parsing, time parts).
* ``operators`` - generic table operators (clean, combine, summarize, order,
  chart data, panel data, sketches).
* ``plans``     - the bike-share dashboard jobs built from those operators.
* ``streaming`` - incremental jobs over arriving exports.
"""

__version__ = "0.1.0"

import sys as _sys

from pyspark import cloudpickle as _cloudpickle

# Functions that run in Python workers (pandas UDFs, grouped and partition
# functions) are shipped by value with each task, so executors do not need
# an installed copy of this package.
_cloudpickle.register_pickle_by_value(_sys.modules[__name__])
