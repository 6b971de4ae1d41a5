"""tradelake: export-declaration lake jobs on Spark.

Monthly trade-declaration deliveries are listed, fingerprinted and landed
(bronze), cleaned into a month-partitioned fact table (silver), measured for
quality, and aggregated into report tables and analyses (gold). Every step is a
DataFrame-to-DataFrame function, so the same code runs in batch jobs, in
Structured Streaming micro-batches and in tests.
"""

__version__ = "0.1.0"

import sys as _sys

from pyspark import cloudpickle as _cloudpickle

# Python tasks (pandas UDFs, mapInPandas, foreachBatch) carry this package's
# functions by value, so executors need not have the package installed.
_cloudpickle.register_pickle_by_value(_sys.modules[__name__])
