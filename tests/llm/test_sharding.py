"""Tests for the Feistel permutation, shard assignment and shard output files."""

import zlib
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import collect_by_doc_id, documents, make_edge_case_documents
from tests.support import tuples
from tillwork.llm import queries
from tillwork.llm.frames import global_row_numbers
from tillwork.llm.sharding import FeistelPermutation, assign_shards, write_shards


@pytest.mark.parametrize("size", [0, 1, 2, 3, 4, 5, 16, 17, 1000, 4097])
def test_permutation_is_bijective_and_round_trips(size):
    permutation = FeistelPermutation(size, seed=3)
    positions = permutation.positions(np.arange(size))
    assert (
        sorted(positions) == list(permutation.numbers(positions)) == list(range(size))
    )


def test_permutation_supports_large_sizes_and_rejects_out_of_range_indices():
    permutation = FeistelPermutation(2**62 + 5)
    indices = np.array([0, 12345, 2**62 + 4])
    assert list(permutation.numbers(permutation.positions(indices))) == list(indices)
    with pytest.raises(ValueError):
        permutation.positions(np.array([-1]))


def test_permutations_are_uncorrelated_with_input_and_across_seeds():
    indices = np.arange(20_000)
    orderings = [
        indices,
        *(FeistelPermutation(len(indices), s).positions(indices) for s in (0, 1)),
    ]
    assert np.abs(np.corrcoef(orderings) - np.eye(3)).max() < 0.03


def test_shard_and_slot_are_determined_by_rank(spark, settings):
    ids = sorted(
        {-(2**63), *(n**5 for n in range(-50, 250)), *range(2**62, 2**62 + 40)}
    )
    positions = FeistelPermutation(len(ids), seed=9).positions(np.arange(len(ids)))
    expected = sorted((doc_id, p % 7, p // 7) for doc_id, p in zip(ids, positions))
    docs = documents(spark, [(doc_id, "the same text") for doc_id in reversed(ids)])
    for n_partitions in (1, 13):
        settings({"spark.sql.shuffle.partitions": str(n_partitions)})
        sharded_df = assign_shards(docs.repartition(n_partitions), 7, seed=9)
        assert tuples(sharded_df.select("doc_id", "shard", "slot")) == expected


def test_row_numbering_is_distributed_across_partitions(spark, settings):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    df = spark.range(8000).select((F.col("id") ** 3).alias("key"))
    row_number, row_count = global_row_numbers(df, F.col("key"))
    rows = (
        df.withColumn("n", row_number)
        .withColumn("task", F.spark_partition_id())
        .collect()
    )
    assert [row.n for row in sorted(rows)] == list(range(row_count))
    assert max(Counter(row.task for row in rows).values()) < row_count / 3


@pytest.mark.parametrize("hot_id", [None, 0, 4000])
def test_skewed_ids_are_distributed_across_partitions(spark, settings, hot_id):
    doc_id = F.when(F.col("id") % 2 == 0, F.lit(hot_id)).otherwise(F.col("id"))
    docs = spark.range(8000).select(doc_id.alias("doc_id"), F.hex("id").alias("text"))
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rows = assign_shards(docs, 4).withColumn("task", F.spark_partition_id()).collect()
    assert sorted(4 * row.slot + row.shard for row in rows) == list(range(8000))
    assert max(Counter(row.task for row in rows).values()) < 8000 / 3

    settings({"spark.sql.shuffle.partitions": "1"})
    assert set(tuples(assign_shards(docs.repartition(3), 4))) == {
        row[:-1] for row in rows
    }


def test_large_keys_stay_ordered_despite_double_precision_loss(spark):
    df = spark.range(400).select((F.col("id") % 4 + 2**62).alias("key"), "id")
    row_number, _ = global_row_numbers(df, F.col("key"), ties=["id"])
    assert tuples(df.select(row_number, "key")) == [
        (n, 2**62 + n // 100) for n in range(400)
    ]


def test_shard_files_are_written_in_slot_order(spark, tmp_path):
    sharded_df = assign_shards(documents(spark, [f"text {n}" for n in range(50)]), 3)
    write_shards(sharded_df, f"{tmp_path}/shards", rows_per_file=4)
    for row in sharded_df.collect():
        (file,) = tmp_path.glob(
            f"shards/shard={row.shard}/part={row.slot // 4}/*.parquet"
        )
        assert pq.ParquetFile(file).read()["text"][row.slot % 4].as_py() == row.text


def test_manifest_matches_sample_documents(spark, sample_dir):
    texts = collect_by_doc_id(
        queries.read_table(spark, sample_dir, "documents"), "text"
    )
    manifest = collect_by_doc_id(queries.shard_manifest(spark, sample_dir))
    assert sorted(16 * row.slot + row.shard for row in manifest.values()) == list(
        range(len(texts))
    )
    for doc_id, text in texts.items():
        row, encoded = manifest[doc_id], text.encode()
        assert (row.size, row.text_crc32, row.law) == (
            len(encoded) + 1,
            zlib.crc32(encoded),
            "rows",
        )


def test_edge_case_rows(spark):
    docs = make_edge_case_documents(spark)
    sharded_df = assign_shards(
        docs.withColumns({"shard": F.lit("x"), "slot": F.lit("y")}), 4
    )
    assert tuples(sharded_df.drop("shard", "slot")) == tuples(docs)
    assignments = tuples(sharded_df.select("slot", "shard"))
    assert assignments == [divmod(n, 4) for n in range(docs.count())]


def test_empty_table(spark):
    assert assign_shards(documents(spark, []), 4).collect() == []
