"""Named reports, written by the executors as sorted CSV files."""

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DoubleType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from tillwork.functions.days import utc_day
from tillwork.operators.joins import null_safe_join, union_all
from tillwork.sources import files

# Use RFC 4180 quoting and disable trimming so that strings round-trip unchanged.
_CSV_OPTIONS = {
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# The reader drops the charToEscapeQuoteEscaping character (NUL by default), so use the quote.
_CSV_READ_OPTIONS = {
    **_CSV_OPTIONS,
    "multiLine": True,
    "charToEscapeQuoteEscaping": '"',
}


def order_by_first_column(df: DataFrame, leading_cols: Sequence[str] = ()) -> DataFrame:
    """Sort by ``leading_cols``, then by all columns from left to right."""
    return df.orderBy(*leading_cols, *df.columns)


def format_report_dates(df: DataFrame) -> DataFrame:
    """Format dates, and the UTC date of timestamps, as ``yyyy-MM-dd`` strings."""

    def to_date(field: StructField) -> Column:
        if isinstance(field.dataType, TimestampType):
            return utc_day(field.name)
        return F.col(field.name).cast("date")

    date_fields = [
        f for f in df.schema if f.dataType.typeName().startswith(("date", "timestamp"))
    ]
    return df.withColumns(
        {field.name: to_date(field).cast("string") for field in date_fields}
    )


def format_report_amounts(df: DataFrame) -> DataFrame:
    """Cast doubles (amounts and ratios) to two decimal places, also avoiding scientific notation."""
    double_cols = [
        field.name for field in df.schema if isinstance(field.dataType, DoubleType)
    ]
    return df.withColumns(
        {name: F.col(name).cast("decimal(38,2)") for name in double_cols}
    )


def blank_report_nulls(df: DataFrame) -> DataFrame:
    """Cast every column to string and replace nulls with empty strings."""
    string_cols = {
        name: F.coalesce(F.col(name).cast("string"), F.lit("")) for name in df.columns
    }
    return df.withColumns(string_cols)


def format_report_cells(df: DataFrame) -> DataFrame:
    """Format all columns as display strings for a report."""
    return blank_report_nulls(format_report_amounts(format_report_dates(df)))


@dataclass(frozen=True)
class ReportFolder:
    """Stores each report as a subdirectory of CSV files whose names sort in row order."""

    spark: SparkSession
    path: str

    def publish(self, title: str, df: DataFrame, order_by: Sequence[str] = ()) -> int:
        """Create or overwrite a report, with a header, and return the number of rows written.

        Dynamic partition overwrite keeps the previous report readable until all new files are
        written. ``df`` is evaluated more than once and should be materialized.
        """
        formatted_df = format_report_cells(order_by_first_column(df, order_by))
        row_count = df.count()
        if row_count:
            writer = formatted_df.withColumn("report", F.lit(title)).write.partitionBy(
                "report"
            )
            writer = writer.option("partitionOverwriteMode", "dynamic")
            output_path = self.path
        else:
            writer = formatted_df.write
            output_path = self.folder(title)
        writer.options(header=True, emptyValue="", **_CSV_OPTIONS).csv(
            output_path, mode="overwrite"
        )
        return row_count

    def has(self, title: str) -> bool:
        """Return whether the report has been published."""
        return files.exists(self.spark, self.folder(title))

    def read(self, title: str, schema: str | StructType) -> DataFrame:
        """Read a report's data rows with the given schema. Empty cells become null."""
        reader = self.spark.read.options(
            header=True, mode="FAILFAST", **_CSV_READ_OPTIONS
        )
        return reader.schema(schema).csv(self.folder(title))

    def read_lines(self, column_counts: Mapping[str, int]) -> DataFrame:
        """Read report lines as published, given a mapping of report title to column count.

        Each row has ``report``, ``row_no`` (0 for the header) and a string array of ``cells``.
        """
        return _number_lines(
            union_all(self._file_lines(*report) for report in column_counts.items())
        )

    def folder(self, title: str) -> str:
        """Validate the title and return the report's directory path."""
        if not re.fullmatch(r"[\w -]+", title):
            raise ValueError(
                f"a report title has letters, digits, blanks and dashes: {title!r}"
            )
        return f"{self.path}/report={title}"

    def _file_lines(self, title: str, column_count: int) -> DataFrame:
        schema = StructType(
            [StructField(f"cell_{i}", StringType()) for i in range(column_count)]
        )
        reader = self.spark.read.schema(schema).options(**_CSV_READ_OPTIONS)
        cells = F.transform(
            F.array(*schema.names), lambda cell: F.coalesce(cell, F.lit(""))
        )
        # Multi-line CSV files are not split across tasks, so IDs increase with the line number.
        return reader.csv(self.folder(title)).select(
            F.lit(title).alias("report"),
            cells.alias("cells"),
            F.col("_metadata.file_name").alias("file"),
            F.monotonically_increasing_id().alias("position"),
        )


def _number_lines(lines_df: DataFrame) -> DataFrame:
    """Assign row numbers across each report's files, keeping only the first file's header.

    The window sorts just one row per file; row numbers are derived from those per-file offsets.
    """
    part_number = F.regexp_extract("file", r"^part-(\d+)", 1).cast("long")
    report_window = Window.partitionBy("report").orderBy(part_number, "file")
    row_offset = F.sum("rows").over(
        report_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    file_stats_df = lines_df.groupBy("report", "file").agg(
        F.min("position").alias("header"), (F.count("*") - 1).alias("rows")
    )
    joined_df = null_safe_join(
        lines_df,
        file_stats_df.withColumn("rows_before", row_offset),
        ["report", "file"],
    )
    return joined_df.filter("position > header OR rows_before IS NULL").selectExpr(
        "report", "zeroifnull(rows_before) + position - header AS row_no", "cells"
    )
