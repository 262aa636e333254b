"""Vocabularies that map sorted feature values to consecutive integer codes."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import assert_true, col, format_string, lit, when

from featuresweep.operators.numbering import number_rows
from featuresweep.sources.workspace import write_table

SCHEMA = "block string, feature_value string, code bigint"


@dataclass(frozen=True)
class Vocabulary:
    """A lookup table from ``block`` and ``feature_value`` to ``code``, plus each block's size."""

    codes: DataFrame
    sizes: dict[str, int]

    @classmethod
    def fit(cls, values_df: DataFrame, numeric_blocks: Sequence[str] = ()) -> Self:
        """Assign codes to the distinct non-null values of all blocks in a single sort.

        Values in ``numeric_blocks`` are sorted as integers, and all others by code point.
        """
        distinct_df = values_df.select("block", "feature_value").dropna().distinct()
        is_numeric = col("block").isin(*numeric_blocks)
        numeric_value = when(is_numeric, col("feature_value").try_cast("bigint"))
        ranked = number_rows(distinct_df, "block", [numeric_value, "feature_value"])
        codes_df = ranked.rows.selectExpr("block", "feature_value", "position AS code")
        return cls(codes_df, ranked.sizes)

    @classmethod
    def fit_column(cls, df: DataFrame, column: str, block: str) -> Self:
        """Fit a single block on a string or integer column."""
        is_numeric = dict(df.dtypes)[column] != "string"
        return cls.fit(
            select_block_values(df, column, block), [block] if is_numeric else []
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load a saved vocabulary from Parquet."""
        codes_df = spark.read.schema(SCHEMA).parquet(path)
        return cls(codes_df, dict(codes_df.groupBy("block").count().collect()))

    def save(self, path: str) -> "Vocabulary":
        """Write the vocabulary to ``path`` and return the saved copy."""
        return Vocabulary(write_table(self.codes, path), self.sizes)

    def encode(
        self, df: DataFrame, column: str, block: str, strict: bool = False
    ) -> DataFrame:
        """Add the ``code`` for ``column``. Unseen values get null, or raise if ``strict``."""
        join_key = col("feature_value").try_cast(df.schema[column].dataType)
        codes_df = self.codes.filter(col("block") == block).select(
            join_key.alias(column), "code"
        )
        encoded_df = df.join(codes_df, column, "left")
        if strict:
            is_valid = col(column).isNull() | col("code").isNotNull()
            message = format_string(
                "The %s vocabulary lacks the value %s", lit(block), column
            )
            encoded_df = encoded_df.filter(assert_true(is_valid, message).isNull())
        return encoded_df.select(*df.columns, "code")


def select_block_values(
    df: DataFrame, column: str, block: str, *extra_columns: str
) -> DataFrame:
    """Select ``extra_columns``, the ``block`` name and ``column`` as a string ``feature_value``."""
    value = col(column).cast("string")
    return df.select(
        *extra_columns, lit(block).alias("block"), value.alias("feature_value")
    )
