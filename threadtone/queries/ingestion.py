"""Queries that ingest dumps, reply trees and exports into flat tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, pmod, xxhash64

from threadtone.operators.comments import flatten_trees, union_batches
from threadtone.plans import ingestion
from threadtone.queries import sql_parts as sql
from threadtone.queries.support import (
    create_scratch_parquet,
    create_scratch_catalog_table,
    create_scratch_table,
)
from threadtone.schemas import COMMENT_CONTENT, COMMENTS, THREADS
from threadtone.scratch import scratch_path
from threadtone.sources.dataset import Dataset
from threadtone.sources.files import (
    read_lines,
    unpack_csv_files,
    unpack_files,
    write_json_lines,
)

# The columns of a message export.
_EXPORT_COLUMNS = [
    "job_guid",
    "created",
    "subreddit",
    "awards",
    "ups",
    "downs",
    "score",
    "gilded",
    "body",
]


def ingest_discussion_dumps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dump threads and comments as JSON Lines, ingest the dumps, and return the union of both tables."""
    data = Dataset(spark, data_dir)
    thread_dump = scratch_path(spark, "thread-dump")
    comment_dump = scratch_path(spark, "comment-dump")
    write_json_lines(data["threads"], thread_dump)
    write_json_lines(data["raw_comments"], comment_dump)
    threads = create_scratch_table(spark, "threads", THREADS)
    comments = create_scratch_table(spark, "comments", COMMENTS)
    ingestion.ingest_dumps(spark, thread_dump, comment_dump, threads, comments)

    comment_records = comments.read().selectExpr(
        "'comment' AS kind",
        "thread_id",
        "comment_id",
        "subreddit_name_prefixed AS subreddit",
        "author",
        "body AS text",
        "score",
        "created_utc",
        "retrieved_utc",
    )
    thread_records = (
        threads.read()
        .withColumn("kind", lit("thread"))
        .withColumnRenamed("title", "text")
    )
    return comment_records.unionByName(thread_records, allowMissingColumns=True)


INGEST_DISCUSSION_DUMPS_SQL = """
    SELECT 'comment' AS kind, thread_id, comment_id, subreddit_name_prefixed AS subreddit, author, body AS text,
           score, created_utc, retrieved_utc
    FROM raw_comments
    UNION ALL SELECT 'thread', thread_id, NULL, subreddit, NULL, title, NULL, created_utc, NULL FROM threads
"""


def upsert_comment_fetches(
    spark: SparkSession, data_dir: str, batches: int = 2
) -> DataFrame:
    """Upsert all fetches in out-of-order batches into a table holding each comment's latest state."""
    fetches = Dataset(spark, data_dir)["raw_comments"]
    table = create_scratch_table(spark, "comments", COMMENTS)
    batch_id_col = pmod(xxhash64("comment_id", "retrieved_utc"), lit(batches))
    for batch_id in range(batches):
        ingestion.merge_fetches(fetches.filter(batch_id_col == batch_id), table)
    return table.read()


UPSERT_COMMENT_FETCHES_SQL = f"WITH {sql.LATEST_COMMENTS_CTE} SELECT * FROM latest"


def flatten_comment_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the top four levels of the nested reply trees into rows of usable comments."""
    return flatten_trees(Dataset(spark, data_dir)["thread_trees"])


_NODE_COLUMNS = "thread_id, node.comment_id, parent_id, depth, " + ", ".join(
    f"node.{name}" for name in COMMENT_CONTENT
)
_REPLIES = "SELECT thread_id, node.comment_id AS parent_id, depth + 1 AS depth, unnest(node.replies) AS node FROM"

FLATTEN_COMMENT_TREES_SQL = f"""
    WITH level0 AS (
        SELECT thread_id, NULL::VARCHAR AS parent_id, 0 AS depth, unnest(comments) AS node FROM thread_trees),
    level1 AS ({_REPLIES} level0), level2 AS ({_REPLIES} level1), level3 AS ({_REPLIES} level2)
    SELECT * FROM ({" UNION ALL ".join(f"SELECT {_NODE_COLUMNS} FROM level{depth}" for depth in range(4))})
    WHERE {sql.USABLE_PREDICATE}
"""


def union_comment_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the flat and nested comments eligible for collection into the message schema, keeping duplicates."""
    data = Dataset(spark, data_dir)
    return union_batches(
        {"flat": data["raw_comments"], "tree": flatten_trees(data["thread_trees"])}
    )


UNION_COMMENT_BATCHES_SQL = f"""
    SELECT 'flat' AS origin, thread_id, comment_id, {sql.MESSAGE_COLUMNS}
    FROM raw_comments WHERE depth < 4 AND {sql.USABLE_PREDICATE}
    UNION ALL SELECT 'tree', thread_id, comment_id, {sql.MESSAGE_COLUMNS} FROM ({FLATTEN_COMMENT_TREES_SQL})
"""


def import_csv_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import the CSV message exports into a new catalog table with string columns."""
    input_dir = scratch_path(spark, "csv-files")
    table = create_scratch_catalog_table(spark, "imported")
    unpack_csv_files(Dataset(spark, data_dir)["csv_lines"], input_dir)
    ingestion.import_csv(
        spark, input_dir, table, columns_if_empty=_EXPORT_COLUMNS, line_break="\n"
    )
    return table.read()


IMPORT_CSV_FILES_SQL = f"""
    WITH records AS (SELECT line FROM csv_lines QUALIFY line_id > min(line_id) OVER (PARTITION BY file_name)),
    fields AS (
        SELECT list_transform(
            regexp_extract_all(',' || line, ',("(?:[^"]|"")*"|[^,]*)', 1),
            lambda field: nullif(if(field LIKE '"%', replace(field[2:-2], '""', '"'), field), '')) AS field
        FROM records WHERE line <> '')
    SELECT {", ".join(f"field[{index}] AS {name}" for index, name in enumerate(_EXPORT_COLUMNS, 1))} FROM fields
"""


def filter_text_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the export lines whose seventh comma-separated token is one character long, and read them back."""
    input_dir = scratch_path(spark, "text-files")
    output_dir = scratch_path(spark, "kept-lines")
    unpack_files(Dataset(spark, data_dir)["csv_lines"], input_dir)
    ingestion.filter_lines(spark, input_dir, output_dir, line_break="\n")
    return read_lines(spark, output_dir, line_break="\n").select("line")


FILTER_TEXT_LINES_SQL = (
    "SELECT line FROM csv_lines WHERE length(string_split(line, ',')[7]) = 1"
)


def copy_label_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy the training labels as bracketed strings into a new catalog table, and export them to Parquet."""
    table = create_scratch_catalog_table(spark, "scores")
    ingestion.copy_column(
        Dataset(spark, data_dir)["training_texts"],
        "label",
        table,
        create_scratch_parquet(spark, "scores-export"),
    )
    return table.read()


COPY_LABEL_COLUMN_SQL = "SELECT '[' || coalesce(label::VARCHAR, 'null') || ']' AS scores FROM training_texts"
