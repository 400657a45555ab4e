"""Spark-native warehouse for economic-indicator time series.

Landed feed text is typed into bronze, conformed into one silver observation
table, and modelled into a gold star schema with deterministic keys; quality
checks, publication tables and time-series reports run on top. Every step is
a DataFrame transformation that Spark partitions, so the same code serves a
handful of series on a laptop and millions of series on a cluster.
"""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Functions this package runs on executors (the fetcher, the label
# normalisation, the trend solve and the forecaster) are shipped by value with each job, so
# executors need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
