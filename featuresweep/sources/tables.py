"""Schemas and readers for the input tables."""

from collections.abc import Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SCHEMAS = {
    "gender_age_train": "device_id bigint, gender string, age int, demo_group string, "
    "file_pos bigint",
    "gender_age_test": "device_id bigint, file_pos bigint",
    "phone_brand_device_model": "file_pos bigint, device_id bigint, phone_brand string, "
    "device_model string",
    "device_events": "event_id bigint, device_id bigint, event_time timestamp_ntz, "
    "received_at timestamp_ntz",
    "app_events": "event_id bigint, app_id bigint",
    "app_labels": "app_id bigint, label_id bigint",
    "label_categories": "label_id bigint, category string",
    "upload_archives": "archive_id bigint, delivery_id bigint, file_name string, "
    "uploaded_at timestamp_ntz, zip_bytes binary",
    "event_lines": "line_id bigint, line_text string",
    "search_spaces": "run_id bigint, metric string, n_folds int, submitted_at timestamp_ntz, "
    "grids array<array<struct<param: string, choices: array<string>>>>",
    "fit_log": "fit_id bigint, run_id bigint, candidate_no int, fold int, n_rows bigint, "
    "score double, fit_seconds double, finished_at timestamp_ntz",
    "holdout_predictions": "device_id bigint, sweep string, candidate_no int, fold int, "
    "true_class int, probs array<double>",
    "later_devices": "device_id bigint, train_pos bigint, test_pos bigint, gender string, age int, "
    "demo_group string, phones array<struct<phone_brand: string, device_model: string>>",
    "later_events": "event_id bigint, device_id bigint, event_time timestamp_ntz, "
    "received_at timestamp_ntz, app_ids array<bigint>",
    "later_labels": "label_id bigint, listed boolean, category string, app_ids array<bigint>",
    "export_files": "file_id bigint, file_name string, modified_at timestamp_ntz, zip_bytes binary",
}

# Input tables by name: a ``TableFolder``, or a plain dict of DataFrames from any other source.
Tables = Mapping[str, DataFrame]


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet``, a file or a directory, with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{folder}/{name}.parquet")


class TableFolder(dict):
    """A lazily loaded mapping of a folder's tables, so only those a job reads need to exist."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__()
        self.spark = spark
        self.folder = folder

    def __missing__(self, name: str) -> DataFrame:
        return self.setdefault(name, read_table(self.spark, self.folder, name))


def create_literal_dataframe(
    spark: SparkSession, rows: Sequence[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame from Python tuples, with size statistics for the optimizer."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )
