"""Write pages to WARC archives (ISO 28500) and read records back with their byte offsets."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillwork.llm.frames import shuffle_cleanup

RECORD_END = "\r\n\r\n"

_VERSION_MARKER = "WARC/1."
_HEADER_BYTES = 1 << 16


def write_archives(
    pages: DataFrame,
    output_dir: str,
    num_archives: int,
    captured_at: str,
    compression: str = "gzip",
) -> None:
    """Write each (``page_id``, ``url``, ``html``) row as a resource record in a new directory.

    Pages are hash-partitioned by ID into ``archive=N`` and sorted, so the same rows always produce
    identical bytes. Choose ``num_archives`` to get files of about 1 GB. ``captured_at`` is an ISO
    8601 timestamp. Null URLs and HTML are written as empty strings, and duplicate rows produce
    duplicate records.
    """
    uri = F.regexp_replace(F.coalesce("url", F.lit("")), r"[\r\n]", "")
    payload = F.coalesce("html", F.lit(""))
    id_hash = F.md5(F.concat_ws(" ", F.lit(captured_at), "page_id", uri))
    uuid = F.regexp_replace(
        id_hash, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "$1-$2-3$3-8$4-$5"
    )
    header_lines = [
        f"{_VERSION_MARKER}1",
        "WARC-Type: resource",
        "WARC-Record-ID: <urn:uuid:%s>",
        "WARC-Date: %s",
        "WARC-Target-URI: %s",
        "Content-Type: text/html; charset=utf-8",
        "Content-Length: %d",
    ]
    fields = (uuid, F.lit(captured_at), uri, F.octet_length(payload))
    record = F.concat(
        F.format_string("\r\n".join(header_lines) + RECORD_END, *fields), payload
    )

    archive = (
        F.pmod(F.xxhash64("page_id"), F.lit(num_archives)).cast("int").alias("archive")
    )
    partitioned = pages.select(archive, "page_id", "url", "html").repartitionById(
        num_archives, "archive"
    )
    records = partitioned.sortWithinPartitions(*partitioned.columns).select(
        "archive", record.alias("value")
    )
    writer = records.write.partitionBy("archive").option("maxRecordsPerFile", 0)
    writer = writer.option("zlib.compress.level", "BEST_SPEED")
    with shuffle_cleanup(pages.sparkSession):
        writer.text(output_dir, compression=compression, lineSep=RECORD_END)


def read_records(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read all records from the plain or gzipped archives in a directory, including corrupt ones.

    Returns ``archive``, ``offset`` and ``length`` (both in uncompressed bytes), ``record_id``,
    ``target_uri``, the raw bytes as ``content`` and a SHA-256-based ``digest``. An archive is a
    file directly under ``input_dir``, or the single file in an ``archive=NAME`` subdirectory.

    Every byte belongs to exactly one record: unparseable bytes are appended to the preceding
    record, or form a record with no ID at the start of a file. A partially readable file yields
    the records before the failure. Bytes are hashed during the scan and shuffled only if
    ``content`` is selected.
    """
    archive_window = Window.partitionBy("archive").orderBy("split", "turn")
    preceding_window = archive_window.rowsBetween(Window.unboundedPreceding, -1)

    is_first = F.row_number().over(archive_window) == 1
    marker = F.when(is_first, "").otherwise(_VERSION_MARKER)
    fragments = _read_fragments(spark, input_dir).withColumn("marker", marker)
    fragments = fragments.withColumn("length", F.col("length") + F.length("marker"))
    offset = F.coalesce(F.sum("length").over(preceding_window), F.lit(0))
    fragments = fragments.withColumn("offset", offset).filter("length > 0")

    def concat_by_offset(value: Column) -> Column:
        parts = F.sort_array(F.collect_list(F.struct("offset", value.alias("part"))))
        return F.array_join(parts["part"], "")

    records = _with_record_start(fragments).groupBy(
        "archive", F.col("start").alias("offset")
    )
    return records.agg(
        F.sum("length").alias("length"),
        *(F.min_by(name, "offset").alias(name) for name in ("record_id", "target_uri")),
        F.sha2(concat_by_offset(F.concat("marker", "digest")), 256).alias("digest"),
        concat_by_offset(F.concat("marker", "value")).cast("binary").alias("content"),
    )


def _with_record_start(fragments: DataFrame) -> DataFrame:
    """Add the ``start`` offset of the record that each fragment belongs to.

    A payload may contain the version marker, in which case the next fragment still falls within
    the record's declared length. A declared length is trusted only if it ends exactly on a fragment
    boundary, so that a corrupt length, or one embedded in a payload, cannot absorb later records.
    """
    offset = F.col("offset")
    exceeds_fragment = F.col("until") > F.col("offset") + F.col("length")
    candidate_ends = F.array(
        offset + F.col("length"), offset + F.greatest("declared_length", "length")
    )
    is_fragment_boundary = F.bool_or(~exceeds_fragment).over(
        Window.partitionBy("archive", "until")
    )
    offset_window = Window.partitionBy("archive").orderBy("offset")
    max_preceding_end = F.max("believed").over(
        offset_window.rangeBetween(Window.unboundedPreceding, -1)
    )
    return (
        fragments.withColumn("until", F.explode(F.array_distinct(candidate_ends)))
        .withColumn("believed", F.when(is_fragment_boundary, F.col("until")))
        .withColumn(
            "opens", F.when(offset >= F.coalesce(max_preceding_end, offset), offset)
        )
        .withColumn("start", F.max("opens").over(offset_window))
        .filter(~exceeds_fragment)
    )


def _read_fragments(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read the fragments between version markers. ``split`` and ``turn`` give their file order."""
    reader = spark.read.options(lineSep=_VERSION_MARKER, ignoreCorruptFiles=True)
    prefix = F.substring(F.col("value").cast("binary"), 1, _HEADER_BYTES).cast("string")
    partition_value = F.regexp_extract(
        "_metadata.file_path", "/archive=([^/]+)/[^/]+$", 1
    )
    fragments = reader.text(input_dir).select(
        F.coalesce(F.nullif(partition_value, F.lit("")), "_metadata.file_name").alias(
            "archive"
        ),
        F.col("_metadata.file_block_start").alias("split"),
        F.monotonically_increasing_id().alias("turn"),
        F.substring_index(prefix, RECORD_END, 1).alias("header"),
        "value",
    )

    def extract_header_field(name: str, pattern: str = r"[^\r\n]*") -> Column:
        return F.nullif(
            F.regexp_extract("header", rf"(?i)\r\n{name}: *({pattern})", 1), F.lit("")
        )

    framing_length = (
        F.octet_length("header") + len(_VERSION_MARKER) + 2 * len(RECORD_END)
    )
    return fragments.withColumns(
        {
            "length": F.octet_length("value").cast("long"),
            "declared_length": framing_length
            + extract_header_field("Content-Length", r"\d{1,15}").cast("long"),
            "record_id": extract_header_field("WARC-Record-ID"),
            "target_uri": extract_header_field("WARC-Target-URI"),
            "digest": F.sha2("value", 256),
        }
    )
