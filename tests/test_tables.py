"""Tests for versioned tables and the scratch directory."""

import uuid
from pathlib import Path
from unittest import mock
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import raise_error

from tests.helpers import create_df, rows, stopped_after
from threadtone.schemas import JOB_RESULTS, LEXICON
from threadtone.scratch import materialize, scratch_path
from threadtone.sources import filesystem
from threadtone.sources.versioned import VersionedTable

INITIAL_ROWS = [("", 0, 1), ("line\nbreak ", 2, 0), ("été😀", 2**40, 3)]
REPLACEMENT_ROWS = [("new", 1, 1)]


@pytest.fixture
def versioned(spark, tmp_path):
    return VersionedTable(spark, str(tmp_path / "table"), LEXICON, rewrite_after=3)


def test_compaction_clusters_rows_by_key(spark, versioned):
    for _ in range(3):
        versioned.append(create_df(spark, LEXICON, [(word, 1, 0) for word in "dbca"]))
    for word in "zyx":
        versioned.upsert(create_df(spark, LEXICON, [(word, 0, 1)]))
    words_per_file = [
        pq.read_table(urlparse(file).path)["word"].to_pylist()
        for file in versioned.read().inputFiles()
    ]
    assert sorted(word for words in words_per_file for word in words) == list(
        "aaabbbcccdddxyz"
    )
    assert all(words == sorted(words) for words in words_per_file)
    assert sum(len(set(words)) for words in words_per_file) == 7


def test_added_since_ignores_compaction_commits(spark, versioned):
    assert versioned.version() == 0
    versioned.append(create_df(spark, LEXICON, INITIAL_ROWS))
    start_version = versioned.version()
    for count in range(3):
        versioned.upsert(create_df(spark, LEXICON, [("new", count, 0)]))
    assert rows(versioned.added_since(start_version)) == [
        ("new", count, 0) for count in range(3)
    ]
    assert versioned.version() == 5 and rows(versioned.added_since(4)) == []


def test_keyed_writes_read_consistently_across_compaction(spark, versioned):
    def create_lexicon_df(*records):
        return create_df(spark, LEXICON, [(word, count, 0) for word, count in records])

    versioned.create(create_lexicon_df(("a", 1), ("b", 1), (None, 1)))
    initial_snapshot = versioned.read()
    versioned.upsert(create_lexicon_df(("a", 2), ("c", 2), (None, 2)))
    versioned.delete(create_lexicon_df(("b", 0), ("c", 0)))
    versioned.append(create_lexicon_df(("b", 3)))
    assert rows(versioned.read(), "word", "pos_count") == [
        (None, 2),
        ("a", 2),
        ("b", 3),
    ]

    versioned.exchange(
        create_lexicon_df(("a", 0)), create_lexicon_df(("a", 4), ("a", 5))
    )
    assert rows(versioned.read(), "word", "pos_count") == [
        (None, 2),
        ("a", 4),
        ("a", 5),
        ("b", 3),
    ]
    assert len({Path(file).parent for file in versioned.read().inputFiles()}) == 1
    assert rows(initial_snapshot, "word", "pos_count") == [
        (None, 1),
        ("a", 1),
        ("b", 1),
    ]


def test_tagged_writes_are_idempotent(spark, versioned):
    for tag in ["batch/1.0", "batch/1.0", "batch/2.0"]:
        versioned.append(create_df(spark, LEXICON, REPLACEMENT_ROWS), tag)
    assert rows(versioned.read()) == REPLACEMENT_ROWS * 2
    assert versioned.has("batch/1.0") and not versioned.has("batch/1")


def test_interrupted_or_failed_write_preserves_existing_rows(spark, versioned):
    replacement_df = create_df(spark, LEXICON, REPLACEMENT_ROWS)
    versioned.create(create_df(spark, LEXICON, INITIAL_ROWS))
    with stopped_after(0):
        versioned.replace(replacement_df, "retried")
    with pytest.raises(Exception, match="task failed"):
        versioned.replace(replacement_df.withColumn("word", raise_error("task failed")))
    assert rows(versioned.read()) == INITIAL_ROWS
    versioned.replace(replacement_df, "retried")
    assert rows(versioned.read()) == REPLACEMENT_ROWS


def test_write_is_rejected_after_concurrent_commit(spark, versioned):
    original_write = VersionedTable._write

    def write_with_concurrent_append(*args):
        original_write(*args)
        with mock.patch.object(VersionedTable, "_write", original_write):
            versioned.append(create_df(spark, LEXICON, REPLACEMENT_ROWS))

    with mock.patch.object(VersionedTable, "_write", write_with_concurrent_append):
        with pytest.raises(RuntimeError, match="Another job"):
            versioned.append(create_df(spark, LEXICON, INITIAL_ROWS))
    assert rows(versioned.read()) == REPLACEMENT_ROWS


@pytest.mark.parametrize("attempts", [("a", "b"), ("b", "a")])
def test_only_one_of_two_concurrent_commits_succeeds(spark, versioned, attempts):
    original_claim = filesystem.claim

    def claim_after_concurrent_upsert(*args):
        with mock.patch.object(filesystem, "claim", original_claim):
            versioned.upsert(create_df(spark, LEXICON, [("word", 2, 2)]))
        return original_claim(*args)

    mock_uuid = mock.Mock(
        uuid4=mock.Mock(
            side_effect=[mock.Mock(hex=attempt_id) for attempt_id in attempts]
        )
    )
    with mock.patch.object(filesystem, "claim", claim_after_concurrent_upsert):
        with mock.patch("threadtone.sources.versioned.uuid", mock_uuid), pytest.raises(
            RuntimeError, match="Another job"
        ):
            versioned.upsert(create_df(spark, LEXICON, [("word", 1, 1)]))
    assert rows(versioned.read()) == [("word", 2, 2)]


def test_upsert_requires_a_table_key(spark, tmp_path):
    with pytest.raises(ValueError, match="no key"):
        VersionedTable(spark, str(tmp_path), JOB_RESULTS).upsert(
            create_df(spark, JOB_RESULTS, [("A", 1)])
        )


def test_materialize_writes_to_configured_checkpoint_dir(spark):
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    files = materialize(spark.range(3), "numbers").inputFiles()
    assert files and all(checkpoint_dir.removeprefix("file:") in file for file in files)


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    session = mock.Mock()
    session.conf.get.return_value = (
        session.sparkContext.getCheckpointDir.return_value
    ) = None
    session.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_path(session, "anything")
