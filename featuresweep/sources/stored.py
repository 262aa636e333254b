"""Parquet tables with atomic, idempotent loads for incremental and streaming jobs.

Each load is written to its own ``load_no=N`` partition and committed by creating a marker file with
its name in ``_loads``. A failed write therefore leaves the table unchanged, and replaying a load is
a no-op. A table supports one writer at a time. Data is never deleted, as other jobs may still be
reading it: ``superseded`` lists the partitions for the storage retention policy to remove.
"""

import logging
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit, max_by, struct

from featuresweep.sources.tables import create_literal_dataframe
from featuresweep.sources.workspace import create_marker, list_file_names

MERGED_LOADS = 16

DataFrameTransform = Callable[[DataFrame], DataFrame]

_log = logging.getLogger(__name__)


class StoredTable:
    """A table that supports append and overwrite loads, with tiered compaction.

    Every ``MERGED_LOADS``-th append compacts the loads since the last compaction, with a higher tier
    at each power of that number. This limits both partitions per read and write amplification.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self.spark = spark
        self.path = path
        self.schema = schema

    def loads(self) -> list[str]:
        """Return the names of the committed loads, oldest first."""
        return [name for _, name in self._markers()]

    def read(self) -> DataFrame:
        """Read the table as of its last committed load."""
        return self._scan(self._live()).drop("load_no")

    def append(
        self,
        df: DataFrame,
        load_name: str,
        on_compact: DataFrameTransform = lambda df: df,
    ) -> None:
        """Append rows, unless ``load_name`` is already committed.

        ``on_compact`` transforms the rows during compaction, e.g. to sort or drop obsolete rows.
        """
        load_no, span = len(self.loads()), 1
        while (load_no + 1) % (span * MERGED_LOADS) == 0:
            span *= MERGED_LOADS
        if loads_to_compact := [n for n in self._live() if n > load_no - span]:
            df = on_compact(
                self._scan(loads_to_compact).drop("load_no").unionByName(df)
            )
        self._commit(
            df, load_name, f"from{loads_to_compact[0]}" if loads_to_compact else "part"
        )

    def replace(self, df: DataFrame, load_name: str) -> None:
        """Replace all rows, unless ``load_name`` is already committed."""
        self._commit(df, load_name, "full")

    def superseded(self) -> list[str]:
        """Return obsolete partition paths, which can be deleted once no job is reading them."""
        obsolete_loads = set(range(max(live_loads := self._live(), default=0))) - set(
            live_loads
        )
        return [f"{self.path}/load_no={load_no}" for load_no in sorted(obsolete_loads)]

    def _commit(self, df: DataFrame, load_name: str, scope: str) -> None:
        committed_loads = self.loads()
        if load_name not in committed_loads:
            load_no = len(committed_loads)
            df.write.parquet(f"{self.path}/load_no={load_no}", mode="overwrite")
            create_marker(
                self.spark, f"{self.path}/_loads/{load_no:010d}.{scope}.{load_name}"
            )
            _log.info("Stored load %s in %s.", load_name, self.path)

    def _markers(self) -> list[list[str]]:
        return [
            name.split(".", 2)[1:]
            for name in list_file_names(self.spark, f"{self.path}/_loads")
        ]

    def _live(self) -> list[int]:
        live_loads = []
        for load_no, (scope, _) in enumerate(self._markers()):
            start_no = int(
                {"full": 0, "part": load_no}.get(scope, scope.removeprefix("from"))
            )
            live_loads = [n for n in live_loads if n < start_no] + [load_no]
        return live_loads

    def _scan(self, load_numbers: list[int]) -> DataFrame:
        schema = f"{self.schema}, load_no int"
        if not load_numbers:
            return create_literal_dataframe(self.spark, [], schema)
        paths = [f"{self.path}/load_no={load_no}" for load_no in load_numbers]
        return (
            self.spark.read.schema(schema).option("basePath", self.path).parquet(*paths)
        )


class UpsertTable(StoredTable):
    """A merge-on-read table with one row per non-null key, updated by upserts.

    A new row replaces the existing one, or is combined with it using ``merge``, which maps each
    column to an associative aggregate. Each load writes only its own rows, which are merged with
    earlier loads at read time. The table is compacted every ``compact_every`` loads.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        key: Sequence[str],
        merge: Mapping[str, Callable[[str], Column]] | None = None,
        compact_every: int = 16,
    ):
        super().__init__(spark, path, schema)
        self.key = list(key)
        self.merge = merge
        self.compact_every = compact_every

    def read(self) -> DataFrame:
        """Return the current row for each key."""
        live_loads = self._live()
        if len(live_loads) < 2:
            return self._scan(live_loads).drop("load_no")
        return self._resolve(self._scan(live_loads[:1]), self._scan(live_loads[1:]))

    def upsert(self, df: DataFrame, load_name: str) -> None:
        """Upsert rows, unless ``load_name`` is already committed. Keys in ``df`` must be unique."""
        live_loads = self._live()
        if len(live_loads) < self.compact_every:
            self._commit(df, load_name, "part")
        else:
            incoming = df.withColumn("load_no", lit(live_loads[-1] + 1))
            changes = self._scan(live_loads[1:]).unionByName(incoming)
            self.replace(self._resolve(self._scan(live_loads[:1]), changes), load_name)

    def combine(self, df: DataFrame) -> DataFrame:
        """Aggregate to one row per key using the ``merge`` functions."""
        agg_exprs = [
            aggregate(name).alias(name) for name, aggregate in self.merge.items()
        ]
        return df.groupBy(self.key).agg(*agg_exprs)

    def _resolve(self, base: DataFrame, changes: DataFrame) -> DataFrame:
        columns = [name for name in base.columns if name != "load_no"]
        if self.merge:
            return self.combine(base.union(changes)).select(columns)
        latest = changes.groupBy(self.key).agg(
            max_by(struct(*columns), "load_no").alias("row")
        )
        unchanged = base.join(changes, self.key, "left_anti")
        return unchanged.select(columns).union(latest.select("row.*"))
