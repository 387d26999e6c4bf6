"""Queries that round-trip input from a data directory through each storage method."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwork import inputs, schemas
from tillwork.marts.blocks import first_purchase
from tillwork.marts.catalog import PRODUCTS
from tillwork.marts.products import top_products
from tillwork.operators.events import flatten_events
from tillwork.sources import tables
from tillwork.sources.day_table import DatePartitionedTable
from tillwork.sources.reports import ReportFolder
from tillwork.sources.scratch import create_scratch_dir


def append_partitioned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the flattened events to a new table and return its row count per date."""
    table = DatePartitionedTable(
        spark, f"{create_scratch_dir(spark)}/events", schemas.RAW_EVENTS_SCHEMA
    )
    table.append(flatten_events(inputs.shop_events(spark, data_dir)))
    return table.read().groupBy("event_date").agg(F.count("*").alias("row_count"))


def materialize_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Query a temp view of the cleaned events for total and engaged counts per event name."""
    view_name = f"cleaned_events_{uuid.uuid4().hex}"
    tables.register_temp_view(inputs.read_cleaned_events(spark, data_dir), view_name)
    counts_df = spark.sql(
        f"""SELECT event_name, count(*) AS row_count, count_if(session_engaged) AS engaged_rows
            FROM {view_name} GROUP BY event_name"""
    )
    spark.catalog.dropTempView(view_name)
    return counts_df


def materialize_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each buyer's first purchase date to a table and read it back."""
    path = f"{create_scratch_dir(spark)}/first_purchases"
    tables.overwrite_table(
        first_purchase(inputs.read_cleaned_events(spark, data_dir)), path
    )
    return tables.read_table(
        spark, path, "user_pseudo_id STRING, first_purchase_date DATE"
    )


def publish_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the product report, best seller first, and read it back. Row 0 is the header."""
    reports = ReportFolder(spark, create_scratch_dir(spark))
    products_df = top_products(inputs.shop_events(spark, data_dir))
    reports.publish(PRODUCTS.title, products_df, order_by=PRODUCTS.order)
    cells = (
        F.col("cells")[i].alias(name) for i, name in enumerate(products_df.columns)
    )
    return reports.read_lines({PRODUCTS.title: len(products_df.columns)}).select(
        "row_no", *cells
    )
