"""Extract the feature values for the nine feature blocks.

A device's *traits* are its brand, model, apps and active hours of the week. The first three are
used directly as feature values. The other blocks are *derived*: an hour of the week maps to a
weekday, an hour and a slot, and an app maps to labels, categories and words. Only traits are
processed at event scale; text cleaning and tokenization run once per label.
"""

from collections.abc import Collection
from dataclasses import dataclass
from functools import reduce
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, expr

from featuresweep.functions import calendar
from featuresweep.operators import joins, links
from featuresweep.operators.vocabulary import select_block_values
from featuresweep.session import run_concurrently
from featuresweep.sources.tables import Tables
from featuresweep.sources.workspace import materialize, materialize_with_size

PHONE_BLOCKS = ("brand", "model")
TIME_BLOCKS = ("weekday", "hour", "slot")
APP_BLOCKS = ("app", "label", "category", "word")

# A trait has either an id or a name. The unused column is 0 or '' so the join key is never null.
TRAIT_COLUMNS = ["id", "name", "kind"]
ID_TRAIT_COLUMNS = ["id", "kind"]


@dataclass(frozen=True)
class DeviceTraits:
    """Device-trait pairs and the mapping from traits to derived feature values.

    ``held`` contains distinct pairs of ``device_id`` and trait; ``device_id`` is null for events
    without a device. ``implied`` maps ``id`` and ``kind`` to ``block`` and ``feature_value``, and
    ``n_implied`` is its row count.
    """

    held: DataFrame
    implied: DataFrame
    n_implied: int

    @classmethod
    def of(cls, spark: SparkSession, tables: Tables, blocks: Collection[str]) -> Self:
        """Extract the traits required by the given blocks, scanning each large table once."""
        extractors = {
            PHONE_BLOCKS: _phone_traits,
            TIME_BLOCKS: _week_hour_traits,
            APP_BLOCKS: _app_traits,
        }
        trait_dfs = [
            extract(tables)
            for group, extract in extractors.items()
            if set(group) & set(blocks)
        ]
        traits_df, (mapping_df, n_mappings) = run_concurrently(
            spark,
            [
                lambda: materialize(reduce(DataFrame.unionByName, trait_dfs)),
                lambda: _map_traits_to_features(spark, tables, blocks),
            ],
        )
        return cls(traits_df, mapping_df, n_mappings)

    @property
    def few_implied(self) -> bool:
        """Whether the trait-to-feature mapping is small enough to broadcast its indices."""
        return self.n_implied <= joins.MAX_BROADCAST_ROWS

    def of_devices(self) -> DataFrame:
        """Return the trait rows with a non-null ``device_id``."""
        return self.held.filter("device_id IS NOT NULL")

    def values(self) -> DataFrame:
        """Return the ``block`` and ``feature_value`` of every matrix column.

        The result may contain duplicates and nulls. Every weekday, hour and catalogue label is
        included. Other values require a trait that occurs in the inputs, and words require one
        that occurs with a non-null ``device_id``.
        """
        observed_df = self.held.groupBy(TRAIT_COLUMNS).agg(
            expr("bool_or(device_id IS NOT NULL) AS on_device")
        )
        direct_expr = "kind, IF(kind = 'app', string(id), name)"
        derived_expr = "block, IF(block != 'word' OR on_device, feature_value, NULL)"
        joined_df = observed_df.join(self.implied, ID_TRAIT_COLUMNS, "left")
        static_df = self.implied.filter("block IN ('weekday', 'hour', 'label')")
        return static_df.drop(*ID_TRAIT_COLUMNS).union(
            joined_df.selectExpr(f"stack(2, {direct_expr}, {derived_expr})")
        )

    def own_indices(self, columns_df: DataFrame) -> DataFrame:
        """Map each brand, model and app trait to its own ``feature_index``."""
        return columns_df.filter("block IN ('brand', 'model', 'app')").selectExpr(
            "IF(block = 'app', try_cast(feature_value AS bigint), 0) AS id",
            "IF(block = 'app', '', feature_value) AS name",
            "block AS kind",
            "feature_index",
        )

    def implied_indices(self, columns_df: DataFrame) -> DataFrame:
        """Map each trait to the ``feature_index`` of every feature derived from it."""
        indexed_df = self.implied.join(columns_df, ["block", "feature_value"])
        return indexed_df.select(*ID_TRAIT_COLUMNS, "feature_index")


def _phone_traits(tables: Tables) -> DataFrame:
    """Extract brand and model traits. Models are keyed by name only, regardless of brand."""
    phones_df = links.get_first_phones(tables["phone_brand_device_model"])
    unpivot_expr = (
        "stack(2, 'brand', phone_brand, 'model', device_model) AS (kind, name)"
    )
    return phones_df.selectExpr("device_id", "0L AS id", unpivot_expr).filter(
        "name IS NOT NULL"
    )


def _week_hour_traits(tables: Tables) -> DataFrame:
    events_df = tables["device_events"].filter("event_time IS NOT NULL")
    hours_df = events_df.select(
        "device_id", calendar.week_hour("event_time").alias("hour")
    ).distinct()
    return hours_df.selectExpr(
        "device_id", "bigint(hour) AS id", "'week_hour' AS kind", "'' AS name"
    )


def _app_traits(tables: Tables) -> DataFrame:
    usage_df = links.app_uses(
        tables["device_events"], tables["app_events"], keep_orphans=True
    )
    device_apps_df = usage_df.select("device_id", "app_id").distinct()
    return device_apps_df.selectExpr(
        "device_id", "app_id AS id", "'app' AS kind", "'' AS name"
    )


def _map_traits_to_features(
    spark: SparkSession, tables: Tables, blocks: Collection[str]
) -> tuple[DataFrame, int]:
    hours_df = spark.range(0, calendar.HOURS_PER_WEEK, 1, 1).selectExpr(
        "id", "'week_hour' AS kind"
    )
    buckets = explode(calendar.time_bucket_names(hours_df.id)).alias(
        "block", "feature_value"
    )
    time_mapping_df = hours_df.select("*", buckets)
    if not {"label", "category", "word"} & set(blocks):
        return time_mapping_df, calendar.HOURS_PER_WEEK * len(TIME_BLOCKS)

    app_labels_df = (
        tables["app_labels"].select("app_id", "label_id").filter("label_id IS NOT NULL")
    )
    catalogue_df = app_labels_df.distinct().selectExpr(
        "app_id AS id", "'app' AS kind", "label_id"
    )
    mapping_dfs = [
        time_mapping_df,
        select_block_values(catalogue_df, "label_id", "label", *ID_TRAIT_COLUMNS),
    ]
    if {"category", "word"} & set(blocks):
        categories_df = links.label_categories(tables)
        text_values_df = select_block_values(
            categories_df, "category", "category", "label_id"
        ).union(
            select_block_values(
                links.explode_category_words(categories_df), "word", "word", "label_id"
            )
        )
        mapping_dfs.append(
            catalogue_df.join(text_values_df, "label_id").drop("label_id")
        )
    return materialize_with_size(
        reduce(DataFrame.union, mapping_dfs).filter(col("block").isin(*blocks))
    )
