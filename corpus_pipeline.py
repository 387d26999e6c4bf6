"""Pipeline that transforms raw documents into a training batch plan.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory containing the
``labels`` and ``benchmark`` tables. All stages except the last preserve the schema of ``docs``,
including any extra columns. Empty input produces empty output.
"""

import argparse
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwork.llm.decontamination import drop_contaminated, find_leaks
from tillwork.llm.frames import store
from tillwork.llm.near_duplicates import drop_near_duplicates
from tillwork.llm.packing import plan_batches
from tillwork.llm.quality import calibrate_rules, drop_low_quality
from tillwork.llm.queries import read_table, get_surrogate_key
from tillwork.llm.surrogates import replace_personal_data
from tillwork.llm.tokens import load_tokenizer, tokenize_documents
from tillwork.sources import files
from tillwork.sources.scratch import release, releasing


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, including those with null or empty text."""
    return drop_low_quality(
        docs, calibrate_rules(docs, read_table(spark, sf_dir, "labels"))
    )


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop exact and near duplicates, keeping a single row with the lowest ID per cluster."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item. Null and empty texts are kept."""
    return drop_contaminated(
        docs, find_leaks(docs, read_table(spark, sf_dir, "benchmark"))
    )


def pseudonymise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with surrogates and recompute ``n_chars`` if present. No rows are dropped."""
    result = replace_personal_data(docs, get_surrogate_key(spark))
    if "n_chars" not in docs.columns:
        return result
    return result.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize every row and assign each sequence to a batch. Null text counts as one token."""
    return plan_batches(tokenize_documents(docs, load_tokenizer()))


STAGES = [
    ("quality_rules", filter_quality),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("personal_data", pseudonymise),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, keeping only the latest result in shared scratch storage."""
    docs = read_table(spark, sf_dir, "documents")
    previous_dfs = []
    for _, stage in STAGES:
        with releasing() as retain:
            docs = retain(store(stage(spark, docs, sf_dir)))
        release(*previous_dfs)
        previous_dfs = [docs]
    return docs


def run_pipeline(spark: SparkSession, sf_dir: str, output: str) -> None:
    """Run all stages, writing each result to a subdirectory of ``output`` named after the stage.

    Each stage writes to a staging directory that is renamed on success. Completed stages are
    skipped, so an interrupted job can be resumed and nothing under ``output`` is overwritten.
    """
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        final_dir = f"{output}/{name}"
        staging_dir = f"{output}/_{name}-{uuid.uuid4().hex}"
        if not files.exists(spark, final_dir):
            with releasing():
                stage(spark, docs, sf_dir).write.parquet(staging_dir)
            files.rename(spark, staging_dir, final_dir)
        docs = spark.read.parquet(final_dir)


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description="Prepare a corpus for training.")
    parser.add_argument(
        "data_dir", help="folder of the documents, labels and benchmark tables"
    )
    parser.add_argument("output", help="folder for the result of each stage")
    options = parser.parse_args()
    session = SparkSession.builder.appName("corpus pipeline").getOrCreate()
    run_pipeline(session, options.data_dir, options.output)
