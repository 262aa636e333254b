"""Spark session configuration for corpus jobs."""

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

from featuresweep.session import SPARK_CONF, job

_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def corpus_job(function: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Mark a job entry point and lower the Arrow batch size unless the session already sets it.

    Each text batch is buffered several times outside the JVM heap during transfer to Python.
    """

    @wraps(function)
    def wrapper(spark: SparkSession, *args, **kwargs) -> DataFrame:
        if spark.conf.get(_ARROW_BATCH_BYTES_CONF, None) is None:
            spark.conf.set(_ARROW_BATCH_BYTES_CONF, SPARK_CONF[_ARROW_BATCH_BYTES_CONF])
        return function(spark, *args, **kwargs)

    return job(wrapper)
