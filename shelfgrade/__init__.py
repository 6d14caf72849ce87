"""Catalog large book collections and score their readability with Spark."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle executor-side helpers by value, so this package need not be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
