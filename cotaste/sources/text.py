"""Read, parse and write directories of text files."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cotaste.errors import MalformedInputError
from cotaste.sources.line_formats import LineFormat
from cotaste.sources.scratch import materialize, materialize_with_metrics

# LF is the only line separator. In CRLF files the CR stays on the line and is treated as padding.
LINE_END = "\n"
_FILE_NAME_PARTITION_PREFIX = "file_name="


def source_file_name() -> Column:
    """Return each row's source file name, or NAME for a part file in a `file_name=NAME` partition directory."""

    def url_decode(encoded: Column) -> Column:
        return F.coalesce(
            F.try_url_decode(F.replace(encoded, F.lit("+"), F.lit("%2B"))), encoded
        )

    parent_dir = F.substring_index(
        F.substring_index("_metadata.file_path", "/", -2), "/", 1
    )
    # Decode twice: Spark escapes the partition value on write, then the whole path in the file metadata.
    partition_value = url_decode(
        url_decode(F.substr(parent_dir, F.lit(len(_FILE_NAME_PARTITION_PREFIX) + 1)))
    )
    return (
        F.when(
            parent_dir == f"{_FILE_NAME_PARTITION_PREFIX}__HIVE_DEFAULT_PARTITION__", ""
        )
        .when(parent_dir.startswith(_FILE_NAME_PARTITION_PREFIX), partition_value)
        .otherwise(url_decode(F.col("_metadata.file_name")))
    )


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a file, glob pattern or directory (recursively) as (file_name, line) rows.

    A file too large for a single writer can be supplied as a `file_name=NAME` directory of part files. Following
    the Hadoop convention, names starting with a dot or an underscore are ignored.
    """
    lines_df = spark.read.text(path, lineSep=LINE_END, recursiveFileLookup=True)
    return lines_df.select(
        source_file_name().alias("file_name"), F.col("value").alias("line")
    )


def restore_text_files(lines_df: DataFrame, path: str) -> None:
    """Write archived (file_name, line) rows back to text files, partitioned by file name."""
    lines_df.select("file_name", "line").write.partitionBy("file_name").text(path)


def scan_text(spark: SparkSession, path: str, line_format: LineFormat) -> DataFrame:
    """Lazily parse a text directory into typed rows. A malformed line fails any action that evaluates it."""
    parse_error = F.raise_error(
        F.format_string(
            f"malformed {line_format.name} line in %s: %s", "file_name", "line"
        )
    )
    validated_cols = [
        F.coalesce(name, parse_error).alias(name) for name in line_format.columns
    ]
    return line_format.with_values(read_lines(spark, path)).select(*validated_cols)


@dataclass(frozen=True)
class ParsedLines:
    """Parse result: typed `rows` for well-formed lines, and `rejected` lines with a `reason` column."""

    rows: DataFrame
    rejected: DataFrame
    rejected_count: int

    def require_all_well_formed(self) -> None:
        """Raise `MalformedInputError` with an example line if any line was rejected."""
        if self.rejected_count:
            example = self.rejected.first()
            raise MalformedInputError(
                f"{self.rejected_count} malformed lines, "
                f"such as {example.line!r:.200} in {example.file_name}: {example.reason}"
            )


def parse_and_materialize(lines_df: DataFrame, line_format: LineFormat) -> ParsedLines:
    """Eagerly parse lines into valid and rejected rows in one pass. Both keep all input columns other than `line`."""
    is_malformed = F.col("reason").isNotNull()
    parsed_df = line_format.parse(lines_df).withColumn(
        "line", F.when(is_malformed, F.col("line"))
    )
    materialized_df, metrics = materialize_with_metrics(
        parsed_df, rejected=F.count("reason")
    )
    return ParsedLines(
        rows=materialized_df.filter(~is_malformed).drop("line", "reason"),
        rejected=materialized_df.filter(is_malformed).drop(*line_format.columns),
        rejected_count=metrics["rejected"],
    )


def write_text(
    df: DataFrame, path: str, line_format: LineFormat, *, ordered: bool = False
) -> None:
    """Write typed rows as text lines, overwriting the directory. A null field fails the write.

    With `ordered`, the output is globally sorted by the format's key when the files are read in name order.
    """
    if ordered:
        df = materialize(df).orderBy(*map(F.expr, line_format.order_sql))
    line = F.coalesce(
        F.expr(line_format.line_sql),
        F.raise_error(f"null field in a {line_format.name} line"),
    )
    df.select(line).write.mode("overwrite").text(path)


def compute_path_fingerprint(spark: SparkSession, path: str) -> str:
    """Return a fingerprint that changes when a file under `path` is added, removed or rewritten."""
    files_df = spark.read.format("binaryFile").load(path, recursiveFileLookup=True)
    digest = files_df.agg(
        F.hex(F.bit_xor(F.xxhash64("path", "length", "modificationTime")))
    ).first()[0]
    return digest or "EMPTY"


def compute_content_digest(spark: SparkSession, path: str) -> str:
    """Return a digest of the lines under `path`, independent of line order and file layout."""
    hash_sum = F.sum(F.xxhash64("line").cast("decimal(38, 0)"))
    return str(read_lines(spark, path).agg(F.zeroifnull(hash_sum)).first()[0])
