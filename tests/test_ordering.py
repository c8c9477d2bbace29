"""Tests that ranks, running totals and lagged rows match an in-memory sort, with and without range partitioning."""

import random
from itertools import accumulate, groupby

import pytest
from pyspark.sql.functions import col, desc

from tests.helpers import (
    CLUSTER_LIKE_CONF,
    create_df,
    sort_rows,
    rows,
    session_settings,
)
from threadtone.operators.ordering import (
    with_row_number,
    with_running_totals,
    slice_rows,
    top_rows,
    with_previous_row,
)
from threadtone.operators.skew import repeat_rows

rng = random.Random(3)
RECORDS = [
    (
        rng.choice(["hot", "hot", None, None, f"k{rng.randrange(20)}"]),
        position * 7 - 500,
        rng.choice([None, -2, 5]),
    )
    for position in rng.sample(range(400), 400)
]
GROUPS = [
    list(group)
    for _, group in groupby(sort_rows(RECORDS), key=lambda record: record[0])
]


@pytest.fixture(
    params=[{}, {**CLUSTER_LIKE_CONF, "spark.sql.shuffle.partitions": "11"}],
    ids=["whole", "sliced"],
)
def table(request, spark):
    with session_settings(spark, request.param):
        yield create_df(spark, "key string, place bigint, amount int", RECORDS)


def test_row_numbers_follow_descending_order(table):
    expected = [
        (record[1], len(group) - index)
        for group in GROUPS
        for index, record in enumerate(group)
    ]
    assert rows(
        with_row_number(table, ["key"], [desc("place")], "number"), "place", "number"
    ) == sorted(expected)


def test_running_totals_skip_nulls(table):
    expected = [
        (*record, total)
        for group in GROUPS
        for record, total in zip(group, accumulate(record[2] or 0 for record in group))
    ]
    assert (
        rows(with_running_totals(table, ["key"], ["place"], {"total": col("amount")}))
        == expected
    )


def test_with_previous_row_preserves_nulls(table):
    expected = {
        record[1]: previous and previous[1:]
        for group in GROUPS
        for previous, record in zip([None, *group], group)
    }
    lagged_df = with_previous_row(table, ["key"], "place", ["place", "amount"])
    assert dict(lagged_df.select("place", "previous").collect()) == expected


@pytest.mark.parametrize("offset, limit", [(0, 1), (57, 200), (390, 50), (400, 5)])
def test_slice_rows_applies_offset_and_limit(table, offset, limit):
    expected = sorted(RECORDS, key=lambda record: record[1])[offset : offset + limit]
    assert rows(slice_rows(table, "place", offset, limit)) == sort_rows(expected)


@pytest.mark.parametrize("limit", [2, 5_000])
def test_top_rows_returns_top_n_per_group(table, limit):
    expected = [
        (*record, rank)
        for group in GROUPS
        for rank, record in enumerate(group[:limit], 1)
    ]
    assert rows(top_rows(table, ["key"], ["place"], limit)) == expected


def test_repeated_rows_are_numbered_consecutively_across_chunks(spark):
    counts = {"none": 0, "one": 1, "full": 100, "many": 251}
    repeated_df = repeat_rows(
        create_df(spark, "name string, copies bigint", counts.items()), "copies", "copy"
    )
    assert rows(repeated_df) == sorted(
        (name, copy_index)
        for name, num_copies in counts.items()
        for copy_index in range(num_copies)
    )
