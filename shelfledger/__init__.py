"""Retail price lists on Spark: discovery, ingestion, price history and comparison."""

import sys

from pyspark import cloudpickle

__version__ = "0.2.0"

# Pickle the few Python helpers that run inside tasks by value, so this package does not need to be
# installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
