"""Test that date-partitioned writes shuffle only when needed to avoid many small files."""

import pytest
from pyspark.sql import functions as F

from tests.support import make_event, make_df, item, shuffled, tuples
from tillwork import inputs, schemas
from tillwork.plans.queries import scan_day_shards
from tillwork.sources.day_table import DatePartitionedTable

PURCHASE = make_event(
    None, 1, "purchase", "A", session=1, revenue=2.0, items=[item("1"), item("2")]
)
NULL_EVENT = {}


def write_source_table(spark, data_dir, num_copies, day_offset_sql, file_count):
    """Write ``num_copies`` copies of a purchase and an all-null row, then read the table back.

    ``day_offset_sql`` is a SQL expression over each copy's ``id`` that sets its event date,
    in days after 2020-11-01.
    """
    event_date = F.expr(
        f"date_format(DATE '2020-11-01' + int({day_offset_sql}), 'yyyyMMdd')"
    )
    samples = F.broadcast(make_df(spark, [PURCHASE, NULL_EVENT]))
    copies = spark.range(num_copies, numPartitions=file_count).crossJoin(samples)
    copies.withColumn("event_date", event_date).drop("id").write.parquet(
        f"{data_dir}/shop_events.parquet"
    )
    return inputs.shop_events(spark, str(data_dir))


def count_row_occurrences(df):
    return tuples(df.groupBy(F.to_json(F.struct(*df.columns))).count())


@pytest.fixture
def shards(spark, tmp_path):
    return DatePartitionedTable(
        spark, f"{tmp_path}/shards", schemas.SHOP_EVENTS_SCHEMA, regroup="auto"
    )


def test_late_events_do_not_trigger_shuffle(spark, tmp_path):
    day_offset_sql = "id DIV 50000 - int(id % 10 = 0)"
    write_source_table(spark, tmp_path, 100_000, day_offset_sql, file_count=2)
    with shuffled(spark) as shuffle_metrics:
        counts = tuples(scan_day_shards(spark, str(tmp_path)))
    assert counts == [
        ("20201101", "purchase", 50_000, 50_000, 100_000),
        ("20201101", None, 50_000, 0, 0),
        ("20201102", "purchase", 45_000, 45_000, 90_000),
        ("20201102", None, 45_000, 0, 0),
    ]
    assert shuffle_metrics["rows"] < 100


def test_unshuffled_write_memory_does_not_grow_with_row_count(spark, tmp_path, shards):
    def measure_write_memory(num_copies):
        source = write_source_table(
            spark, tmp_path / str(num_copies), num_copies, "id % 2", file_count=1
        )
        with shuffled(spark) as shuffle_metrics:
            shards.write_days(source)
        return shuffle_metrics["memory"]

    assert measure_write_memory(200_000) == measure_write_memory(20_000)


def test_write_preserves_rows_with_missing_values_and_other_partitions(
    spark, tmp_path, shards
):
    existing_df = make_df(
        spark, [make_event(day, 1, "scroll", "B") for day in ("20201031", "20201101")]
    )
    shards.write_days(existing_df)
    source = write_source_table(
        spark, tmp_path, 30_000, "nullif(id % 3, 2)", file_count=1
    )
    with shuffled(spark) as shuffle_metrics:
        shards.write_days(source.replace("20201102", "", "event_date"))
        shards.write_days(source.limit(0))
    assert shuffle_metrics["rows"] < 100
    # Empty and null dates share a partition directory, so both are read back as null.
    expected = source.replace("20201102", None, "event_date")
    assert count_row_occurrences(shards.read()) == count_row_occurrences(
        expected.union(existing_df.filter("event_date = '20201031'"))
    )


def test_input_files_are_not_packed_into_task_spanning_many_dates(
    spark, tmp_path, shards, settings
):
    settings({"spark.sql.files.minPartitionNum": "1"})
    source = write_source_table(spark, tmp_path, 216_000, "id DIV 6000", file_count=4)
    with shuffled(spark) as shuffle_metrics:
        shards.write_days(source)
    assert shuffle_metrics["rows"] < 100
    assert list(shards.file_counts().values()) == [1] * 36


@pytest.mark.parametrize("size, days", [(600, 3), (400_000, 33)])
def test_interleaved_dates_are_repartitioned(spark, tmp_path, shards, size, days):
    shards.write_days(
        write_source_table(spark, tmp_path, size, f"id % {days}", file_count=2)
    )
    assert list(shards.file_counts().values()) == [1] * days
    assert shards.read().count() == 2 * size
