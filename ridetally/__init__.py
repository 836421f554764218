"""Spark reports, data-quality checks, streaming jobs and models for hourly bike-share counts."""

import sys

from pyspark import cloudpickle

# Pickle the NumPy-based functions by value so executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
