"""Pre-load audits of raw deliveries: schema drift and late-arriving events."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playmart.functions.json_values import json_type_name
from playmart.functions.times import utc_date
from playmart.sources.feeds import Feed
from playmart.sources.records import (
    validate_records,
    filter_valid_records,
    parse_objects,
)

# Log files are delivered under logs/YYYY/MM/DD/.
_DELIVERY_FOLDER_PATTERN = r"\Alogs/((?!0000)[0-9]{4}/[0-9]{2}/[0-9]{2})/"


def detect_schema_drift(feed: Feed, raw_df: DataFrame) -> DataFrame:
    """List each top-level field and JSON type, and whether the field is ``mapped`` by the feed.

    Loads silently ignore unknown fields, so this is where a renamed or new field shows up.
    Every well-formed object is counted, even if its values do not fit the staging schema.
    """
    json_type = F.expr(json_type_name("value")).alias("json_type")
    return (
        parse_objects(raw_df)
        .select("file_path", F.explode_outer("object").alias("field", "value"))
        .filter(F.isnotnull("field"))
        .groupBy(F.lit(feed.name).alias("source"), "field", json_type)
        .agg(
            F.count("*").alias("records"), F.count_distinct("file_path").alias("files")
        )
        .withColumn("mapped", F.col("field").isin(feed.mapped_fields))
    )


def summarize_arrival_delays(feed: Feed, raw_df: DataFrame) -> DataFrame:
    """Count valid events by delivery date and days late, with their share of that delivery."""
    folder = F.regexp_extract("file_path", _DELIVERY_FOLDER_PATTERN, 1)
    delivery_date = F.translate(folder, "/", "-").try_cast("date")
    delivery_total = F.sum("events").over(Window.partitionBy("delivery_date"))
    return (
        filter_valid_records(validate_records(raw_df, feed))
        .groupBy("file_path", utc_date(F.col("ts")).alias("event_date"))
        .count()
        .withColumn("delivery_date", delivery_date)
        .groupBy(
            "delivery_date",
            F.date_diff("delivery_date", "event_date").alias("days_late"),
        )
        .agg(F.sum("count").alias("events"))
        .withColumn("share", F.col("events") / delivery_total)
    )
