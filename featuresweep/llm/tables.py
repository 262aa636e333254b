"""Corpus table schemas and I/O helpers for corpus tables and saved models."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from featuresweep.learners.numeric import serialize_arrays, deserialize_arrays
from featuresweep.sources.tables import create_literal_dataframe

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}
_MODEL_SCHEMA = "classes array<string>, arrays binary"


def read_corpus_table(spark: SparkSession, input_dir: str, name: str) -> DataFrame:
    """Read ``<input_dir>/<name>.parquet``, a file or a directory, with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{input_dir}/{name}.parquet")


def write_model(
    spark: SparkSession, path: str, classes: Sequence[str], arrays: Sequence[np.ndarray]
) -> None:
    """Write a model's class names and arrays to a new single-row Parquet table."""
    create_literal_dataframe(
        spark, [(classes, serialize_arrays(*arrays))], _MODEL_SCHEMA
    ).write.parquet(path)


def read_model(spark: SparkSession, path: str) -> tuple[list[str], list[np.ndarray]]:
    """Read the class names and arrays saved by ``write_model``."""
    ((classes, arrays),) = spark.read.schema(_MODEL_SCHEMA).parquet(path).collect()
    return classes, deserialize_arrays(arrays)
