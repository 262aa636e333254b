"""Read a later snapshot of the seven input tables, delivered as three nested tables."""

from pyspark.sql import DataFrame, SparkSession

from featuresweep.sources.tables import read_table


def read_snapshot_tables(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """Flatten the snapshot. Null elements yield rows of nulls; null or empty arrays yield no rows."""
    devices, events, labels = (
        read_table(spark, folder, f"later_{name}")
        for name in ("devices", "events", "labels")
    )
    train, test = (
        devices.filter(f"{split}_pos IS NOT NULL") for split in ("train", "test")
    )
    phones = devices.selectExpr("device_id", "posexplode(phones) AS (file_pos, phone)")
    return {
        "gender_age_train": train.selectExpr(
            "device_id", "gender", "age", "demo_group", "train_pos AS file_pos"
        ),
        "gender_age_test": test.selectExpr("device_id", "test_pos AS file_pos"),
        "phone_brand_device_model": phones.select("file_pos", "device_id", "phone.*"),
        "device_events": events.drop("app_ids"),
        "app_events": events.selectExpr("event_id", "explode(app_ids) AS app_id"),
        "app_labels": labels.selectExpr("explode(app_ids) AS app_id", "label_id"),
        "label_categories": labels.filter("listed").select("label_id", "category"),
    }
