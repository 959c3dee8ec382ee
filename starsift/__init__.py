"""Collect, enrich and report on app-store reviews with Apache Spark."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle the package's task code by value so that it doesn't have to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
