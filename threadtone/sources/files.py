"""Readers and writers for text, JSON Lines and CSV files.

A file is identified by its path relative to the input directory.
A large file may be split into part files in a ``file_name=NAME`` partition; readers treat it as one file.
"""

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    from_csv,
    inline,
    lit,
    min_by,
    monotonically_increasing_id,
    regexp_replace,
    replace,
    url_decode,
)

from threadtone.operators.skew import enable_skew_split
from threadtone.schemas import TableSchema
from threadtone.scratch import materialize
from threadtone.sources import filesystem

# A carriage return is whitespace in JSON, so it does not end a record.
JSON_LINE_BREAK = "\n"

# Quotes inside a quoted field are doubled; a backslash is an ordinary character.
_CSV_DIALECT = {"quote": '"', "escape": '"'}


def read_lines(
    spark: SparkSession, path: str, line_break: str | None = None
) -> DataFrame:
    """Read text files as one ``file_name`` and ``line`` row per line, including blank lines.

    Lines end at LF, CR or CRLF unless ``line_break`` specifies the line separator.
    """
    return to_file_lines(
        spark.read.schema(build_text_schema(spark, path)).text(
            path, lineSep=line_break
        ),
        path,
    )


def read_numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read JSON Lines files like :func:`read_lines`, adding a 1-based ``line_id`` within each file.

    Files are scanned in parallel blocks; a line's number is its position in its block plus the line
    count of all preceding blocks.
    """
    block_key = ["file_name", "file_path", "file_block_start"]
    scanned_df = read_lines(spark, path, JSON_LINE_BREAK).select(
        "*",
        "_metadata.file_path",
        "_metadata.file_block_start",
        monotonically_increasing_id().alias("serial"),
    )
    lines = materialize(scanned_df, "lines")
    cumulative_window = Window.partitionBy("file_name").orderBy(
        "file_path", "file_block_start"
    )
    offsets = (
        lines.groupBy(*block_key)
        .agg(count("*").alias("lines"), F.max("serial").alias("last_serial"))
        .select(
            *block_key,
            (F.sum("lines").over(cumulative_window) - col("last_serial")).alias(
                "shift"
            ),
        )
    )
    return lines.join(offsets, block_key).select(
        (col("serial") + col("shift")).alias("line_id"), "file_name", "line"
    )


def build_text_schema(spark: SparkSession, path: str) -> str:
    """Return the schema for a text directory. Partition type inference would turn a name like 007 into a number."""
    partitioned = any(
        name.startswith("file_name=")
        for name in filesystem.list_child_names(spark.sparkContext, path)
    )
    return "value string, file_name string" if partitioned else "value string"


def to_file_lines(text_df: DataFrame, path: str) -> DataFrame:
    """Convert a batch or streaming text read of ``path`` to ``file_name`` and ``line`` columns."""
    if "file_name" in text_df.columns:
        file_name = coalesce("file_name", lit(""))
    else:
        depth = filesystem.static_prefix_depth(text_df.sparkSession.sparkContext, path)
        relative_path = regexp_replace(
            "_metadata.file_path", f"^[^/]*(//[^/]*)?/([^/]*/){{0,{depth}}}", ""
        )
        # Spark reports the path as a URI, where a plus sign is literal and must not be decoded as a space.
        file_name = url_decode(replace(relative_path, lit("+"), lit("%2B")))
    return text_df.select(file_name.alias("file_name"), col("value").alias("line"))


def read_json_lines(spark: SparkSession, path: str, schema: TableSchema) -> DataFrame:
    """Read JSON Lines with a schema: missing keys are null, extra keys are ignored and malformed lines fail."""
    return spark.read.schema(schema.ddl).json(
        path, mode="FAILFAST", lineSep=JSON_LINE_BREAK
    )


def read_csv(
    spark: SparkSession,
    path: str,
    columns_if_empty: Sequence[str] = (),
    line_break: str | None = None,
) -> DataFrame:
    """Read CSV files as untrimmed string columns named by the header.

    Empty and missing fields are null, and extra fields are dropped. Lines end at LF or CRLF unless
    ``line_break`` specifies the line separator. Empty input has no header and raises an error unless
    ``columns_if_empty`` provides the column names.
    """
    sep_option = {"lineSep": line_break or "\n"}
    options = {**sep_option, "header": "true", "recursiveFileLookup": "true"}
    all_lines = spark.read.options(**options).text(path)
    if columns_if_empty and all_lines.isEmpty():
        return all_lines.select(
            *(col("value").alias(name) for name in columns_if_empty)
        )
    columns = [
        name.removesuffix("\r")
        for name in spark.read.options(**options, **_CSV_DIALECT).csv(path).columns
    ]

    # With quoting disabled and a delimiter that never occurs, Spark returns whole lines and skips each header.
    data_lines = (
        spark.read.schema("value string")
        .options(**options, quote="", sep=uuid.uuid4().hex)
        .csv(path)
    )
    # The CSV reader skips whitespace-only lines; add them back, since each is a single-field record.
    lines = data_lines.union(all_lines.filter(col("value").rlike(r"\A[\x00-\x20]+\z")))
    line = col("value") if line_break else regexp_replace("value", r"\r\z", "")
    ddl = ", ".join(f"field{index} string" for index in range(len(columns)))
    records = lines.filter(line != "").select(
        inline(array(from_csv(line, ddl, {**_CSV_DIALECT, **sep_option})))
    )
    return records.toDF(*columns)


def write_lines(lines: DataFrame, path: str) -> None:
    """Write a single string column as text files in a new directory."""
    lines.write.text(path)


def write_json_lines(df: DataFrame, path: str) -> None:
    """Write rows as JSON Lines to a new directory, omitting null fields."""
    df.write.json(path, ignoreNullFields=True)


def unpack_files(lines: DataFrame, path: str) -> None:
    """Reconstruct files from ``line_id``, ``file_name`` and ``line`` rows, splitting large ones into part files."""
    _write_parts(lines.repartitionByRange("file_name", "line_id"), path, "file_name")


def unpack_csv_files(
    lines: DataFrame, path: str, lines_per_part: int = 100_000
) -> None:
    """Reconstruct CSV files like :func:`unpack_files`, repeating the header in every part file."""
    file_metadata = lines.groupBy("file_name").agg(
        F.min("line_id").alias("header_id"),
        min_by("line", "line_id").alias("header"),
        ceil(count("*") / lines_per_part).alias("parts"),
    )
    headers = file_metadata.selectExpr(
        "file_name",
        "explode(sequence(0, parts - 1)) AS part",
        "header_id AS line_id",
        "header AS line",
    )
    records = (
        lines.join(enable_skew_split(file_metadata, "file_name"), "file_name")
        .filter("line_id > header_id")
        .selectExpr(
            "file_name", "pmod(xxhash64(line_id), parts) AS part", "line_id", "line"
        )
    )
    _write_parts(
        headers.unionByName(records).repartition("file_name", "part"),
        path,
        "file_name",
        "part",
    )


def _write_parts(lines: DataFrame, path: str, *partition_cols: str) -> None:
    sorted_df = lines.sortWithinPartitions(*partition_cols, "line_id")
    sorted_df.select(*partition_cols, "line").write.partitionBy(*partition_cols).option(
        "maxRecordsPerFile", 0
    ).text(path)
