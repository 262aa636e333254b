"""Category text normalization and list formatting."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_remove,
    coalesce,
    lit,
    lower,
    replace,
    split,
    translate,
)

# Placeholder that makes missing values a separate category.
MISSING_CATEGORY = "nan"
# Punctuation that separates words in category texts.
WORD_SEPARATORS = "()_/"


def normalize_category(category: Column | str) -> Column:
    """Lowercase a category and replace separators, and the hyphen in ``game-``, with spaces.

    Spaces are neither trimmed nor collapsed, so normalization is idempotent.
    """
    lowercased = lower(coalesce(category, lit(MISSING_CATEGORY)))
    genre_split = replace(lowercased, lit("game-"), lit("game "))
    return translate(genre_split, WORD_SEPARATORS, " " * len(WORD_SEPARATORS))


def words(text: Column | str) -> Column:
    """Split text on space characters and return the distinct non-empty tokens."""
    return array_distinct(array_remove(split(text, " "), ""))


def join_with_commas(values: Column) -> Column:
    """Format an array as a comma-separated string."""
    return array_join(values.cast("array<string>"), ",")
