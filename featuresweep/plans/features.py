"""Jobs that transform the seven input tables into feature blocks and the design matrix."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, expr, get, try_divide

from featuresweep.functions.text import join_with_commas
from featuresweep.operators import cohorts, links
from featuresweep.operators.matrix import BLOCKS, FeatureSpace
from featuresweep.operators.traits import PHONE_BLOCKS, TIME_BLOCKS
from featuresweep.operators.vocabulary import Vocabulary
from featuresweep.session import run_concurrently, job
from featuresweep.sources.tables import (
    TableFolder,
    Tables,
    create_literal_dataframe,
    read_table,
)
from featuresweep.sources.workspace import (
    resolve_output_folder,
    materialize,
    write_table,
)


@job
def attribute_features(spark: SparkSession, input_dir: str) -> DataFrame:
    """One-hot encode the brand and model of each cohort device's first phone record.

    Returns one row per split, device and block, with the value's ``code`` and the block's
    ``width``. Strings are matched exactly, and null values produce no row.
    """
    return _build_block_entries(spark, input_dir, PHONE_BLOCKS)


@job
def time_features(spark: SparkSession, input_dir: str) -> DataFrame:
    """Encode the weekdays, hours and weekday-hour slots in which each cohort device was active.

    Weekdays and hours use their values as codes. Observed slots are encoded in lexicographic
    order, so ``0_10`` precedes ``0_2``. The slot block always has 168 columns.
    """
    return _build_block_entries(spark, input_dir, TIME_BLOCKS)


@job
def app_label_features(spark: SparkSession, input_dir: str) -> DataFrame:
    """Encode the apps observed on each cohort device and the labels of those apps.

    Returns one row per split, device, block and ``code``. Every app in the events and every label
    in the catalogue gets a code, even if no cohort device has it.
    """
    return _build_block_entries(spark, input_dir, ("app", "label"))


@job
def category_features(spark: SparkSession, input_dir: str) -> DataFrame:
    """Encode the normalized, untokenized category strings of each cohort device's apps.

    Returns one row per split, device and category. Labels that normalize to the same string share
    one feature, and a label without text maps to the category ``nan``.
    """
    return _build_text_entries(spark, input_dir, "category")


@job
def word_features(spark: SparkSession, input_dir: str) -> DataFrame:
    """Build a binary bag of words from the categories of each cohort device's apps.

    Returns one row per split, device and word. Tokenizing lets related categories, such as game
    genres, share a feature.
    """
    return _build_text_entries(spark, input_dir, "word")


@job
def basic_features_job(spark: SparkSession, input_dir: str) -> DataFrame:
    """Assign row ids to both cohorts and encode phone and time features, without reading apps.

    Useful as a smoke test on new data. Returns one row per split and device; weekdays, hours and
    slot codes are comma-separated lists in ascending order.
    """
    tables = TableFolder(spark, input_dir)
    space, devices_df = run_concurrently(
        spark,
        [
            lambda: FeatureSpace.fit(spark, tables, PHONE_BLOCKS + TIME_BLOCKS),
            lambda: cohorts.get_numbered_cohorts(tables),
        ],
    )
    get_codes = space.layout.codes
    return space.rows(devices_df).select(
        *devices_df.columns,
        get(get_codes("brand"), 0).alias("brand_code"),
        get(get_codes("model"), 0).alias("model_code"),
        join_with_commas(get_codes("weekday")).alias("weekdays"),
        join_with_commas(get_codes("hour")).alias("hours"),
        join_with_commas(get_codes("slot")).alias("slot_codes"),
    )


@job
def design_matrix(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the nine-block train and test matrices and return their rows with indices as strings.

    Returns one row per split and device, with its row id in file order, its class code if
    labelled, the matrix width and its non-zero column indices. The job fails on duplicate cohort
    devices or event ids.
    """
    tables = TableFolder(spark, input_dir)
    return write_design_matrix(spark, tables, resolve_output_folder(spark, output_dir))


def write_design_matrix(
    spark: SparkSession, tables: Tables, output_dir: str
) -> DataFrame:
    """Write ``design_matrix``, partitioned by split, and its ``feature_columns`` metadata."""
    space, devices_df, classes_df, _ = run_concurrently(
        spark,
        [
            lambda: FeatureSpace.fit(spark, tables),
            lambda: cohorts.get_numbered_cohorts(tables, "demo_group"),
            lambda: cohorts.class_labels(tables["gender_age_train"]),
            lambda: cohorts.require_unique_keys(tables),
        ],
    )
    matrix_df = space.rows(
        devices_df.join(classes_df, "demo_group", "left")
    ).selectExpr(
        "split",
        "device_id",
        "row_id",
        "label",
        f"{space.layout.width}L AS width",
        "indices",
    )
    saved_df, _ = run_concurrently(
        spark,
        [
            lambda: write_table(
                matrix_df, f"{output_dir}/design_matrix", partition_by="split"
            ),
            lambda: write_table(space.columns(), f"{output_dir}/feature_columns"),
        ],
    )
    return saved_df.withColumn("indices", join_with_commas(col("indices")))


@job
def fit_vocabularies(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit and save the vocabulary of every block whose values come from the data.

    Codes are consecutive from 0, in numeric order for ids and code point order for strings, so
    they are deterministic for a given input.
    """
    blocks = [block for block in BLOCKS if block not in ("weekday", "hour")]
    space = FeatureSpace.fit(spark, TableFolder(spark, input_dir), blocks)
    return space.vocabulary.save(
        f"{resolve_output_folder(spark, output_dir)}/vocabularies"
    ).codes


@job
def apply_vocabulary(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Encode the test devices' apps with a saved vocabulary fitted on the training devices' apps.

    Out-of-vocabulary apps are flagged as ``unseen``, or fail the job if ``strict``.
    """
    tables = TableFolder(spark, input_dir)
    device_apps_df = materialize(links.device_apps(tables))
    train_df = device_apps_df.join(tables["gender_age_train"], "device_id", "left_semi")
    test_df = device_apps_df.join(tables["gender_age_test"], "device_id", "left_semi")
    path = f"{resolve_output_folder(spark, output_dir)}/train_app_vocabulary"
    vocab = Vocabulary.fit_column(train_df, "app_id", "app").save(path)
    return vocab.encode(test_df, "app_id", "app", strict).selectExpr(
        "*", "code IS NULL AS unseen"
    )


@job
def encode_target(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each training group's class code, device count and share of labelled devices.

    Codes follow the sort order of the group names. The shares show the class imbalance.
    """
    classes_df = cohorts.class_labels(read_table(spark, input_dir, "gender_age_train"))
    return classes_df.withColumn(
        "share", col("devices") / classes_df.agg(F.sum("devices")).scalar()
    )


@job
def feature_layout(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report each block's offset and width in the matrix, with its entry and device counts.

    Returns one row per split and block, showing which blocks drive matrix width and density.
    """
    tables = TableFolder(spark, input_dir)
    space = FeatureSpace.fit(spark, tables)
    counts_df = (
        space.rows(cohorts.cohort_devices(tables))
        .withColumn("feature_index", explode("indices"))
        .groupBy(
            "split",
            "device_id",
            space.layout.locate("feature_index")["block"].alias("block"),
        )
        .count()
        .groupBy("split", "block")
        .agg(F.sum("count").alias("entries"), count("*").alias("devices"))
    )
    layout_df = create_literal_dataframe(
        spark,
        [
            (split, block, span.start, len(span))
            for split in cohorts.SPLITS
            for block, span in space.layout.spans.items()
        ],
        "split string, block string, first_index bigint, width bigint",
    )
    return layout_df.join(counts_df, ["split", "block"], "left").fillna(0)


@job
def feature_support(spark: SparkSession, input_dir: str) -> DataFrame:
    """List every feature and compare the fractions of train and test devices that have it.

    A large ``share_gap`` indicates distribution shift between the cohorts, so a model should not
    rely on that feature.
    """
    tables = TableFolder(spark, input_dir)
    space = FeatureSpace.fit(spark, tables)
    support_df = (
        space.rows(cohorts.cohort_devices(tables))
        .selectExpr("split", "explode(indices) AS feature_index")
        .groupBy("feature_index")
        .agg(*[expr(f"count_if(split = '{s}') AS {s}_devices") for s in cohorts.SPLITS])
    )
    train_share, test_share = (
        try_divide(f"{split}_devices", tables[name].agg(count("*")).scalar())
        for split, name in cohorts.SPLITS.items()
    )
    features_df = (
        space.columns().drop("code").join(support_df, "feature_index", "left").fillna(0)
    )
    return features_df.withColumn("share_gap", train_share - test_share)


def _build_block_entries(
    spark: SparkSession, input_dir: str, blocks: tuple[str, ...]
) -> DataFrame:
    tables = TableFolder(spark, input_dir)
    return FeatureSpace.fit(spark, tables, blocks).entries(
        cohorts.cohort_devices(tables)
    )


def _build_text_entries(spark: SparkSession, input_dir: str, block: str) -> DataFrame:
    tables = TableFolder(spark, input_dir)
    space = FeatureSpace.fit(spark, tables, [block])
    vocab_df = space.vocabulary.codes.selectExpr("code", f"feature_value AS {block}")
    entries_df = space.entries(cohorts.cohort_devices(tables)).join(vocab_df, "code")
    return entries_df.select("split", "device_id", block, "code", "width")
