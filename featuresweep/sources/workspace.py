"""Intermediate and output tables on storage shared by all executors.

Intermediate results reused by several Spark jobs are materialized as Parquet under
``spark.checkpoint.dir``. This truncates their lineage, protects against executor loss, and gives
the optimizer accurate size statistics for choosing join strategies.
"""

import tempfile
import threading
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from functools import partial
from typing import Self

from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame, SparkSession

from featuresweep.session import run_concurrently

_init_lock = threading.Lock()
_scratch_folders: list[str] = []


def get_checkpoint_folder(spark: SparkSession) -> str:
    """Return the checkpoint folder, falling back to a temporary one in local mode only."""
    sc = spark.sparkContext
    with _init_lock:
        folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
        if folder:
            return folder.rstrip("/")
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="featuresweep-"))
        return sc.getCheckpointDir()


def resolve_output_folder(spark: SparkSession, output_dir: str | None) -> str:
    """Return ``output_dir`` if given, otherwise a unique path under the checkpoint folder."""
    return (
        output_dir
        or f"{get_checkpoint_folder(spark)}/featuresweep-output-{uuid.uuid4().hex}"
    )


def create_scratch_folder(spark: SparkSession) -> str:
    """Create a folder under the checkpoint folder that is deleted when the application exits."""
    folder = f"{get_checkpoint_folder(spark)}/featuresweep-scratch-{uuid.uuid4().hex}"
    filesystem, path = _get_filesystem_and_path(spark, folder)
    filesystem.mkdirs(path)
    filesystem.deleteOnExit(path)
    _scratch_folders.append(folder)
    return folder


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the scratch folders created by any thread while the context was active.

    Intended for long-lived sessions. Results needed afterwards must be written out before exiting.
    """
    initial_count = len(_scratch_folders)
    try:
        yield
    finally:
        while len(_scratch_folders) > initial_count:
            filesystem, path = _get_filesystem_and_path(spark, _scratch_folders.pop())
            filesystem.delete(path, True)


def write_table(
    frame: DataFrame,
    path: str,
    partition_by: str | None = None,
    compression: str | None = None,
) -> DataFrame:
    """Write a Parquet table in overwrite mode and return a DataFrame that reads it back."""
    frame.write.parquet(path, "overwrite", partition_by, compression)
    stored = frame.sparkSession.read.schema(frame.schema).parquet(path)
    return stored.select(frame.columns) if partition_by else stored


def write_tables(tables: Mapping[str, DataFrame], folder: str) -> dict[str, DataFrame]:
    """Write named tables under a folder concurrently and return DataFrames that read them back."""
    spark = next(iter(tables.values())).sparkSession
    writes = [
        partial(write_table, df, f"{folder}/{name}") for name, df in tables.items()
    ]
    return dict(zip(tables, run_concurrently(spark, writes)))


def materialize(
    frame: DataFrame, partition_by: str | None = None, compression: str | None = None
) -> DataFrame:
    """Write a DataFrame to a scratch table and read it back, so it is computed only once."""
    path = f"{create_scratch_folder(frame.sparkSession)}/rows"
    return write_table(frame, path, partition_by, compression)


def materialize_with_size(
    frame: DataFrame, row_size_expr: str = "1"
) -> tuple[DataFrame, int]:
    """Materialize a DataFrame and return it with the sum of ``row_size_expr`` (default: row count).

    An ``Observation`` would avoid the extra scan, but in Spark 4.1 it makes the session
    non-serializable, which breaks prediction with MLlib classifiers in that session.
    """
    materialized = materialize(frame)
    ((size,),) = materialized.selectExpr(f"sum({row_size_expr})").collect()
    return materialized, size or 0


class LoopCache:
    """A context manager that caches RDDs across loop iterations and releases them on exit."""

    def __init__(self, spark: SparkSession):
        self._spark, self._kept = spark, set()
        folder = get_checkpoint_folder(spark)
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(folder)

    def keep(self, rdd: RDD, checkpoint: bool = False) -> RDD:
        """Lazily persist an RDD, optionally checkpointing it to truncate its lineage."""
        self._kept.add(rdd.persist(StorageLevel.MEMORY_AND_DISK_DESER))
        if checkpoint:
            rdd.checkpoint()
        return rdd

    def release(self, *rdds: RDD) -> None:
        """Unpersist cached RDDs and delete their checkpoints. Nothing may still depend on them."""
        for rdd in rdds:
            self._kept.remove(rdd)
            if checkpoint_file := rdd.unpersist().getCheckpointFile():
                filesystem, path = _get_filesystem_and_path(
                    self._spark, checkpoint_file
                )
                filesystem.delete(path, True)

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_) -> None:
        self.release(*self._kept)


def list_file_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in a folder, or an empty list if it does not exist."""
    filesystem, path = _get_filesystem_and_path(spark, folder)
    if not filesystem.exists(path):
        return []
    return sorted(status.getPath().getName() for status in filesystem.listStatus(path))


def create_marker(spark: SparkSession, marker_path: str) -> None:
    """Create an empty marker file; fail if it already exists."""
    filesystem, path = _get_filesystem_and_path(spark, marker_path)
    filesystem.create(path, False).close()


def _get_filesystem_and_path(spark: SparkSession, uri: str):
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(uri)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
