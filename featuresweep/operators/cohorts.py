"""Train and test cohorts, target labels and cross-validation folds."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, lit

from featuresweep.operators.numbering import NumberedRows, number_rows
from featuresweep.sources.tables import Tables

SPLITS = {"train": "gender_age_train", "test": "gender_age_test"}
N_FOLDS = 5

_UNIQUE_KEYS = {
    "gender_age_train": "device_id",
    "gender_age_test": "device_id",
    "device_events": "event_id",
}


def cohort_devices(tables: Tables, *columns: str) -> DataFrame:
    """Union both cohorts as ``split``, ``device_id`` and ``columns``. A device may be in both."""
    train, test = (
        tables[name].withColumn("split", lit(split)) for split, name in SPLITS.items()
    )
    return train.unionByName(test, allowMissingColumns=True).select(
        "split", "device_id", *columns
    )


def get_numbered_cohorts(tables: Tables, *columns: str) -> DataFrame:
    """Return the cohort devices with a ``row_id`` assigned in file order within each split."""
    numbered = number_rows(
        cohort_devices(tables, "file_pos", *columns), "split", ["file_pos"]
    )
    return numbered.rows.selectExpr(
        "split", "device_id", "position AS row_id", *columns
    )


def class_labels(df: DataFrame, target: str = "demo_group") -> DataFrame:
    """Return each non-null target value with its rank (``label``) and row count (``devices``)."""
    class_counts = (
        df.dropna(subset=target).groupBy(target).agg(count("*").alias("devices"))
    )
    ranked = number_rows(class_counts.selectExpr("*", "0 AS whole"), "whole", [target])
    return ranked.rows.selectExpr(target, "int(position) AS label", "devices")


def assign_folds(
    df: DataFrame, stratify_by: str, order_by: str = "file_pos", n_folds: int = N_FOLDS
) -> NumberedRows:
    """Split each class, in order, into contiguous folds whose sizes differ by at most one row.

    Larger folds come first. Drops rows with a null class, and adds ``fold`` and
    ``label`` (the rank of the row's class).
    """
    if n_folds < 2:
        raise ValueError("Cross-validation needs at least two folds.")
    numbered = number_rows(df.dropna(subset=stratify_by), stratify_by, [order_by])
    size = f"(group_size DIV {n_folds})"
    remainder = f"(group_size % {n_folds})"
    fold = expr(
        f"""int(IF(position < {remainder} * ({size} + 1), position DIV ({size} + 1),
                   (position - {remainder}) DIV {size})) AS fold"""
    )
    folds_df = numbered.rows.select(*df.columns, expr("group_no AS label"), fold)
    return NumberedRows(folds_df, numbered.sizes)


def fold_sizes(n_rows: int, n_folds: int = N_FOLDS) -> list[int]:
    """Return the fold sizes that ``assign_folds`` produces for a class with ``n_rows`` rows."""
    size, remainder = divmod(n_rows, n_folds)
    return [size + (fold < remainder) for fold in range(n_folds)]


def require_unique_keys(tables: Tables) -> None:
    """Raise on duplicate cohort device ids or event ids, which would silently duplicate rows."""
    duplicate_dfs = [
        tables[name]
        .groupBy(key)
        .count()
        .filter("count > 1")
        .selectExpr(f"'{name}.{key}'", key)
        for name, key in _UNIQUE_KEYS.items()
    ]
    by_source = (
        reduce(DataFrame.union, duplicate_dfs).toDF("source", "id").groupBy("source")
    )
    violations = [
        f"{source} repeats {n} value(s), such as {min_id}"
        for source, n, min_id in by_source.agg(count("*"), F.min("id")).collect()
    ]
    if violations:
        raise ValueError(f"Keys must be unique, but {'; '.join(sorted(violations))}.")
