"""Column layout and device encoding for the sparse binary feature matrix."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, expr

from featuresweep.functions.calendar import DAYS_PER_WEEK, HOURS_PER_DAY, HOURS_PER_WEEK
from featuresweep.operators.traits import ID_TRAIT_COLUMNS, TRAIT_COLUMNS, DeviceTraits
from featuresweep.operators.vocabulary import Vocabulary
from featuresweep.sources.tables import Tables

# Feature blocks, in matrix column order.
BLOCKS = (
    "brand",
    "model",
    "app",
    "label",
    "category",
    "weekday",
    "hour",
    "slot",
    "word",
)
NUMERIC_BLOCKS = ("app", "label", "weekday", "hour")
FIXED_WIDTHS = {"weekday": DAYS_PER_WEEK, "hour": HOURS_PER_DAY, "slot": HOURS_PER_WEEK}

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class FeatureLayout:
    """The range of matrix columns assigned to each feature block."""

    spans: dict[str, range]

    @classmethod
    def of(cls, widths: dict[str, int]) -> Self:
        """Build a layout of contiguous blocks with the given widths."""
        ends = dict(zip(widths, accumulate(widths.values())))
        return cls(
            {block: range(end - widths[block], end) for block, end in ends.items()}
        )

    @property
    def width(self) -> int:
        """The number of matrix columns."""
        return sum(len(span) for span in self.spans.values())

    def locate(self, index: str) -> Column:
        """Map a feature index to a struct of ``block``, in-block ``code`` and block ``width``."""
        branches = " ".join(
            f"WHEN {index} < {span.stop} THEN "
            f"struct('{block}' AS block, {index} - {span.start} AS code, {len(span)}L AS width)"
            for block, span in self.spans.items()
        )
        return expr(f"CASE {branches} END")

    def codes(self, block: str) -> Column:
        """Return a row's ``indices`` that fall within a block, as block-relative codes."""
        span = self.spans[block]
        block_indices = f"filter(indices, i -> i >= {span.start} AND i < {span.stop})"
        return expr(f"transform({block_indices}, i -> i - {span.start})")


@dataclass(frozen=True)
class FeatureSpace:
    """Feature columns fitted on the full tables, so they are consistent across cohorts."""

    traits: DeviceTraits
    vocabulary: Vocabulary
    layout: FeatureLayout

    @classmethod
    def fit(
        cls, spark: SparkSession, tables: Tables, blocks: Sequence[str] = BLOCKS
    ) -> Self:
        """Fit the given blocks, reading only the tables they need."""
        if not blocks or set(blocks) - set(BLOCKS):
            raise ValueError(f"Choose feature blocks from {BLOCKS}, not {blocks}.")
        traits = DeviceTraits.of(spark, tables, blocks)
        values_df = traits.values().filter(col("block").isin(*blocks))
        vocabulary = Vocabulary.fit(values_df, NUMERIC_BLOCKS)
        sizes = vocabulary.sizes | FIXED_WIDTHS
        widths = {block: sizes.get(block, 0) for block in blocks}
        _log.info("Fitted feature blocks of widths %s.", widths)
        return cls(traits, vocabulary, FeatureLayout.of(widths))

    def columns(self) -> DataFrame:
        """Return the ``feature_index`` and ``code`` of each ``block`` and ``feature_value``."""
        starts = ", ".join(
            f"'{block}', {span.start}L" for block, span in self.layout.spans.items()
        )
        index_expr = f"map({starts})[block] + code AS feature_index"
        return self.vocabulary.codes.selectExpr(index_expr, "*")

    def rows(self, devices_df: DataFrame) -> DataFrame:
        """Add each device's sorted feature ``indices``, which are empty if it has no features."""
        return encode_devices(devices_df, self.traits, self.columns())

    def entries(self, devices_df: DataFrame) -> DataFrame:
        """Return device features in long format, each with ``block``, ``code`` and ``width``."""
        nonzero_df = devices_df.join(
            _nonzero_entries(self.traits, self.columns()), "device_id"
        )
        entries_df = nonzero_df.withColumn(
            "_place", self.layout.locate("feature_index")
        )
        return entries_df.select(*devices_df.columns, "_place.*")


def encode_devices(
    devices_df: DataFrame, traits: DeviceTraits, features_df: DataFrame
) -> DataFrame:
    """Add feature ``indices`` to distinct device rows, ignoring out-of-vocabulary values.

    Traits are deduplicated, so a device's group size depends on its features, not its event count.
    If the implied-feature lookup has few enough rows to broadcast, traits are shuffled by device
    first, so the much larger join fan-out is never shuffled.
    """
    if not traits.few_implied:
        nonzero_df = devices_df.join(
            _nonzero_entries(traits, features_df), "device_id", "left"
        )
        indices = expr("sort_array(collect_list(feature_index)) AS indices")
        return nonzero_df.groupBy(devices_df.columns).agg(indices)

    # Week hours never map directly to a feature column, and would add 168 hot keys to the join.
    traits_df = traits.of_devices()
    is_hour = col("kind") == "week_hour"
    indexed_df = traits_df.filter(~is_hour).join(
        traits.own_indices(features_df), TRAIT_COLUMNS, "left"
    )
    direct_df = indexed_df.unionByName(
        traits_df.filter(is_hour), allowMissingColumns=True
    )
    by_trait = traits.implied_indices(features_df).groupBy(ID_TRAIT_COLUMNS)
    implied_df = by_trait.agg(
        expr("array_distinct(collect_list(feature_index)) AS implied")
    )
    merged_expr = (
        "collect_list(feature_index) || array_distinct(flatten(collect_list(implied)))"
    )
    return (
        devices_df.join(direct_df.hint("merge"), "device_id", "left")
        .join(broadcast(implied_df), ID_TRAIT_COLUMNS, "left")
        .groupBy(devices_df.columns)
        .agg(expr(f"sort_array({merged_expr}) AS indices"))
    )


def _nonzero_entries(traits: DeviceTraits, features_df: DataFrame) -> DataFrame:
    """Return the distinct (``device_id``, ``feature_index``) pairs."""
    traits_df = traits.of_devices()
    entry_cols = ["device_id", "feature_index"]
    direct_df = traits_df.join(traits.own_indices(features_df), TRAIT_COLUMNS)
    lookup_df = traits.implied_indices(features_df)
    implied_df = traits_df.join(
        broadcast(lookup_df) if traits.few_implied else lookup_df, ID_TRAIT_COLUMNS
    )
    return direct_df.select(entry_cols).union(implied_df.select(entry_cols).distinct())
