"""Queries that run the corpus operators with production settings on tables in a data directory."""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwork.inputs import table_path
from tillwork.llm import decontamination, language, quality, urls
from tillwork.llm.chunks import text_bytes
from tillwork.llm.near_duplicates import cluster_near_duplicates
from tillwork.llm.packing import plan_batches
from tillwork.llm.secret_scan import find_secrets
from tillwork.llm.sharding import assign_shards
from tillwork.llm.surrogates import replace_personal_data
from tillwork.llm.tokens import load_tokenizer, tokenize_documents
from tillwork.operators.joins import null_safe_join

SURROGATE_KEY_CONF = "spark.tillwork.surrogates.secret"

_NUM_SHARDS = 16
_GENERIC_SECRET_KINDS = ("assign", "access", "hex")
_URL_RULES_SQL = """
    VALUES ('org', '/', 'allow'), ('example.org', '/es/', 'block'),
           ('example.org', '/en/1', 'block'), ('com', '/fr/', 'allow'), ('com', '/de/', 'block')
    AS listed(host, path, verdict)
"""

log = logging.getLogger(__name__)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the ``documents``, ``labels``, ``benchmark`` or ``pages`` Parquet table."""
    return spark.read.parquet(table_path(data_dir, name))


def get_surrogate_key(spark: SparkSession) -> bytes:
    """Return the key from the Spark config, or warn and fall back to an insecure test-only key."""
    key = spark.conf.get(SURROGATE_KEY_CONF, None)
    if not key:
        log.warning(
            "%s is not set, so surrogates come from a key that anyone knows",
            SURROGATE_KEY_CONF,
        )
    return (key or "trial").encode()


def length_bucket_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize all documents and assign each sequence a length bucket, batch and slot."""
    return plan_batches(
        tokenize_documents(read_table(spark, data_dir, "documents"), load_tokenizer())
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language using profiles learned from an 80% training split."""
    docs = read_table(spark, data_dir, "documents")
    is_holdout = (F.crc32(F.col("doc_id").cast("string")) % 5).eqNullSafe(0)
    predictions = language.identify_languages(
        docs, language.learn_profiles(docs.filter(~is_holdout))
    )
    return predictions.select(
        "doc_id", is_holdout.alias("held_out"), "lang_pred", "score", "margin"
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and verdict, using cutoffs calibrated per language."""
    docs = read_table(spark, data_dir, "documents")
    cutoffs = quality.calibrate_rules(docs, read_table(spark, data_dir, "labels"))
    return quality.evaluate_quality(docs, cutoffs).select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        *(
            "base_failed",
            "kept",
            F.array_join("failed_rules", ",").alias("failed_rules"),
        ),
        "risk_bound",
    )


def shard_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's position in 16 shuffled shards, with a size and checksum to verify it.

    Shards are balanced by row count. Adding a shard reassigns all rows, so ``grown_shard`` is null.
    """
    return assign_shards(read_table(spark, data_dir, "documents"), _NUM_SHARDS).select(
        "doc_id",
        (F.length(text_bytes()).cast("long") + 1).alias("size"),
        F.crc32(text_bytes()).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def surrogate_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace PII in each document with surrogates, and report the count and kinds replaced."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return replace_personal_data(docs, get_surrogate_key(spark), report="kinds").select(
        "doc_id",
        "text",
        F.size("kinds").cast("long").alias("n_replaced"),
        F.array_join("kinds", ",").alias("kinds"),
    )


def contamination_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents containing a benchmark item, verbatim or with changed values, and identify it."""
    docs = read_table(spark, data_dir, "documents")
    leaks = decontamination.find_leaks(docs, read_table(spark, data_dir, "benchmark"))
    return decontamination.flag_contaminated(docs, leaks)


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page's URL, using allow/block list matches as training labels for the rest."""
    pages = read_table(spark, data_dir, "pages")
    listed_rules = spark.sql(_URL_RULES_SQL)
    labelled_urls = null_safe_join(
        pages.select("url"), urls.match_listed_rules(pages, listed_rules), ["url"]
    )
    mined_rules = urls.mine_block_rules(
        labelled_urls.selectExpr("url", "verdict = 'block' AS blocked")
    )
    return urls.classify_urls(pages, listed_rules, mined_rules)


def duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster exact and near-duplicate documents, and flag the one to keep in each cluster."""
    return cluster_near_duplicates(read_table(spark, data_dir, "documents"))


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's secrets as ``kind:start:end``, with counts and a hash of generic spans.

    A span covers the whole match, so for an assignment it runs from the keyword to the end of the
    value.
    """

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret["kind"].isin(*kinds))

    def format_spans(secrets: Column) -> Column:
        spans = F.transform(
            secrets, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(spans, ",")

    return find_secrets(
        read_table(spark, data_dir, "documents"), whole_match=True
    ).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in _GENERIC_SECRET_KINDS
        ),
        F.sha2(format_spans(filter_by_kind(*_GENERIC_SECRET_KINDS)), 256).alias(
            "base_sha256"
        ),
        format_spans(F.col("secrets")).alias("spans"),
    )
