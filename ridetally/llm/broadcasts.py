"""Broadcast this package's objects to executors that don't have the package installed."""

import pickle

from pyspark import Broadcast, cloudpickle
from pyspark.sql import SparkSession


class _PickleWithClasses:
    """Wrapper that serializes a value with its class definitions and unpickles as the value itself."""

    def __init__(self, value: object):
        self._value = value

    def __reduce__(self) -> tuple:
        return pickle.loads, (cloudpickle.dumps(self._value),)


def broadcast(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast a value, loaded once per Python worker. The caller is responsible for bounding its size."""
    return spark.sparkContext.broadcast(_PickleWithClasses(value))
