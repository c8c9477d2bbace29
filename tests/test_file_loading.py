"""Tests for loading files from disk. The malformed lines are synthetic."""

import gzip
import json
import math
import random

import pytest

from tests.awkward_data import MALFORMED_LINES
from tests.helpers import (
    assert_same_rows,
    create_df,
    rows,
    session_settings,
    stopped_after,
)
from threadtone import schemas
from threadtone.operators.reviews import is_malformed, line_errors, parse_review_lines
from threadtone.plans import ingestion, review_loading
from threadtone.sources import files
from threadtone.sources.tables import ParquetFiles
from threadtone.sources.versioned import VersionedTable


def make_review_json(rating, text):
    return json.dumps({"overall": rating, "reviewText": text})


@pytest.fixture
def folder(tmp_path):
    (tmp_path / "in").mkdir()
    return tmp_path / "in"


@pytest.fixture
def table(spark, tmp_path):
    return lambda name, schema: VersionedTable(spark, str(tmp_path / name), schema)


def test_parser_rejects_non_strict_json(spark):
    non_strict_lines = [
        '{"overall": NaN}',
        '{"overall": 5,}',
        '{"overall": 05}',
        '{"x": "a\tb"}',
        '{"x": "\\q"}',
        '{},"seal":1}',
    ]
    parsed_df = parse_review_lines(
        create_df(spark, "line string", zip(MALFORMED_LINES + non_strict_lines))
    )
    assert set(rows(parsed_df, "overall", "review_text", "fault")) == {
        (None, None, "malformed")
    }


def test_parser_matches_strict_json_parser_on_fuzzed_lines(spark):
    def reject_constant(constant):
        raise ValueError(constant)

    def parse_strict(line):
        try:
            record = json.loads(line, parse_int=float, parse_constant=reject_constant)
        except ValueError:
            return None, None, True
        match isinstance(record, dict) and (
            record.get("overall"),
            record.get("reviewText"),
        ):
            case (float() | None) as rating, (str() | None) as text:
                return rating, text, False
        return None, None, True

    def mutate_line(line):
        for _ in range(rng.randint(1, 3)):
            position = rng.choice(
                [
                    0,
                    len(line),
                    rng.randrange(len(line) + 1),
                    rng.randrange(len(line) + 1),
                ]
            )
            line = (
                line[:position]
                + rng.choice(fragments)
                + line[position + rng.choice([0, 0, 1, 3]) :]
            )
        return line

    rng = random.Random(0)
    seed_lines = [
        make_review_json(5, 'a "b"'),
        '{"x":[1,{"overall":2}],"overall":1.5e0,"reviewText":null}',
        "{}",
    ]
    fragments = [
        *"{}[]\",:\\ \t\r01.-e/'",
        "",
        "null",
        "NaN",
        ',"k":1',
        ',"k":null',
        '},"k":{',
        "/**/",
    ]
    lines = sorted({mutate_line(rng.choice(seed_lines)) for _ in range(20_000)})
    parsed_df = parse_review_lines(
        create_df(spark, "line string", zip(lines))
    ).withColumn("fault", is_malformed())
    assert rows(parsed_df) == [(line, *parse_strict(line)) for line in lines]


def test_same_named_files_are_identified_by_relative_path(spark, folder, table):
    for day, line in [(1, make_review_json(5, "sound")), (2, "{broken")]:
        (folder / f"day={day}").mkdir()
        (folder / f"day={day}" / "part-0.jsonl").write_text(line)
    target = table("reviews", schemas.LOADED_REVIEWS)
    failures = table("failures", schemas.FAILED_FILES)
    review_loading.load_reviews(spark, str(folder), target, failures)
    assert rows(target.read()) == [(5.0, "sound", "day=1/part-0.jsonl")]
    assert rows(failures.read(), "file_name") == [("day=2/part-0.jsonl",)]
    assert rows(files.read_lines(spark, f"file://{folder}/*=1/part*"), "file_name") == [
        ("day=1/part-0.jsonl",)
    ]
    assert rows(
        files.read_lines(spark, f"{folder}/day=1/part-0.jsonl"), "file_name"
    ) == [("part-0.jsonl",)]


def test_carriage_return_does_not_terminate_json_line(spark, folder):
    (folder / "a.jsonl").write_bytes(
        b'{"overall":\r5, "reviewText": "ok"}\r\n{broken\n'
    )
    assert rows(line_errors(files.read_numbered_lines(spark, str(folder)))) == [
        ("a.jsonl", 2, "malformed")
    ]


def test_carriage_return_terminates_csv_record_only_in_crlf(spark, folder):
    (folder / "crlf.csv").write_bytes(
        b'name,note\r\n1,"one\rtwo"\r\n\r\n2,plain\r\n3\r\n \r\n4,\r\n'
    )
    (folder / "lf.csv").write_bytes(b'name,note\n5,"end\r"\n')
    imported_df = files.read_csv(spark, str(folder))
    assert imported_df.columns == ["name", "note"]
    assert rows(imported_df) == [
        (" ", None),
        ("1", "one\rtwo"),
        ("2", "plain"),
        ("3", None),
        ("4", None),
        ("5", "end\r"),
    ]


def test_file_with_malformed_line_is_rejected_and_reported(spark, folder, table):
    valid_reviews = [(None, "unrated"), (1.0, ""), (5.0, "x" * 8000)]
    (folder / "sound 1+1.jsonl").write_text(
        "\r\n".join(
            [
                *(make_review_json(*row) for row in valid_reviews),
                make_review_json(5, "x" * 8001),
                "{}",
            ]
        )
    )
    (folder / "damaged.jsonl").write_text(
        f"{make_review_json(5, 'lost')}\n\n{{broken\n"
    )
    (folder / "packed.jsonl.gz").write_bytes(
        gzip.compress(make_review_json(4, "packed").encode())
    )
    target = table("reviews", schemas.LOADED_REVIEWS)
    failures = table("failures", schemas.FAILED_FILES)

    assert review_loading.load_reviews(spark, str(folder), target, failures) == 1
    expected = [(*row, "sound 1+1.jsonl") for row in valid_reviews] + [
        (4.0, "packed", "packed.jsonl.gz")
    ]
    assert_same_rows(target.read().collect(), expected)
    assert rows(failures.read(), "file_name", "malformed_lines") == [
        ("damaged.jsonl", 2)
    ]


def test_tagged_load_quarantines_only_invalid_lines(spark, folder, table):
    (folder / "a.jsonl").write_text(
        f'{make_review_json(5, "ok")}\n{{"overall":4}}\n{{broken\n'
    )
    target = table("reviews", schemas.LOADED_REVIEWS)
    quarantine = table("quarantine", schemas.REJECTED_LINES)
    review_loading.load_tagged_reviews(
        spark, str(folder), target, quarantine, source="shoes"
    )
    assert rows(target.read()) == [(5.0, "ok", "shoes")]
    assert rows(quarantine.read()) == [
        ("a.jsonl", "malformed", "{broken"),
        ("a.jsonl", "missing_field", '{"overall":4}'),
    ]


def test_line_numbers_are_preserved_across_input_splits(spark, folder):
    lines_by_file = {
        name: [
            make_review_json(5, f"{name} {line_number}") if line_number % 70 else ""
            for line_number in range(1, 300)
        ]
        for name in "ab"
    }
    for name, lines in lines_by_file.items():
        (folder / name).write_text("\n".join(lines))
    with session_settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": "2000",
            "spark.sql.files.openCostInBytes": "1",
        },
    ):
        numbered_df = files.read_numbered_lines(spark, str(folder))
    expected = [
        (line_number, name, line)
        for name, lines in lines_by_file.items()
        for line_number, line in enumerate(lines, 1)
    ]
    assert rows(numbered_df) == sorted(expected)
    assert rows(line_errors(numbered_df)) == [
        (name, line_number, "malformed")
        for name in "ab"
        for line_number in (70, 140, 210, 280)
    ]


@pytest.mark.parametrize("commits", [0, 1, 2, 3])
def test_interrupted_batch_load_resumes_without_gaps_or_duplicates(
    spark, table, commits
):
    records = [
        (
            index * 10,
            "ab"[index % 2],
            make_review_json(5, str(index)) if index % 5 else "{broken",
        )
        for index in range(14)
    ]
    lines_df = create_df(spark, schemas.LINES, records)
    target = table("reviews", schemas.BATCHED_REVIEWS)
    ledger = table("ledger", schemas.LOAD_LEDGER)

    def load():
        review_loading.load_in_batches(
            lines_df, target, ledger, lines_per_batch=3, batches_per_commit=3
        )

    with stopped_after(commits):
        load()
    load()
    load()
    assert rows(target.read(), "review_text") == sorted(
        (str(index),) for index in range(14) if index % 5
    )
    assert rows(ledger.read()) == [
        ("a", 0, 0, 40, 3, 2),
        ("a", 1, 60, 100, 3, 2),
        ("a", 2, 120, 120, 1, 1),
        ("b", 0, 10, 50, 3, 2),
        ("b", 1, 70, 110, 3, 3),
        ("b", 2, 130, 130, 1, 1),
    ]


def test_json_dumps_preserve_edge_case_values_and_ignore_unknown_keys(spark, folder):
    threads = [
        ("t1", "", "line\nbreak\u2028😀", 1.25),
        ("t2", None, None, math.nan),
        ("t3", " ", "", -math.inf),
    ]
    files.write_json_lines(
        create_df(spark, schemas.THREADS, threads), str(folder / "dump")
    )
    (folder / "dump" / "more.json").write_text(
        '{"thread_id": "t4", "flair": {"colour": "red"}}'
    )
    ingested_df = files.read_json_lines(spark, str(folder / "dump"), schemas.THREADS)
    assert_same_rows(ingested_df.collect(), [*threads, ("t4", None, None, None)])


def test_reading_malformed_json_dump_raises(spark, folder):
    (folder / "dump.json").write_text('{"thread_id": "t1"}\n{broken\n')
    with pytest.raises(Exception, match="MALFORMED_RECORD"):
        files.read_json_lines(spark, str(folder), schemas.THREADS).collect()


def test_csv_lines_with_malformed_quotes_produce_one_row_each(spark, folder, tmp_path):
    (folder / "a.csv").write_text(
        'name,note\n1,"unclosed\n2,st"ray\n\n3,"a,""b"""\n4,"x"y,z\n'
    )
    target = ParquetFiles(spark, str(tmp_path / "imported"))
    ingestion.import_csv(spark, str(folder), target)
    assert rows(target.read(), "name") == [("1",), ("2",), ("3",), ("4",)]
    assert ("3", 'a,"b"') in rows(target.read())


def test_csv_split_into_part_files_imports_all_rows(spark, folder):
    lines = [
        (0, "big.csv", "number"),
        *((number, "big.csv", str(number)) for number in range(1, 50)),
    ]
    files.unpack_csv_files(
        create_df(spark, schemas.LINES, lines), str(folder / "parts"), lines_per_part=10
    )
    imported_df = files.read_csv(spark, str(folder / "parts"))
    assert len(imported_df.inputFiles()) == 5
    assert rows(imported_df) == sorted((str(number),) for number in range(1, 50))


def test_merge_fetches_is_order_independent_and_idempotent(spark, table):
    def create_batch(*fetches):
        return create_df(
            spark,
            schemas.COMMENTS,
            [
                dict(zip(["comment_id", "retrieved_utc", "body"], row))
                for row in fetches
            ],
        )

    newer_df = create_batch(("a", 2, None), ("b", 1, "first"))
    older_df = create_batch(("a", 1, "stale"), ("b", 2, "edited"), ("c", 1, "new"))
    comments = table("comments", schemas.COMMENTS)
    for batch_df in (newer_df, older_df, newer_df):
        ingestion.merge_fetches(batch_df, comments)
    assert rows(comments.read(), "comment_id", "body") == [
        ("a", None),
        ("b", "edited"),
        ("c", "new"),
    ]
