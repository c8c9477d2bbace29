"""Generate a small synthetic test dataset dominated by edge cases."""

import json
import math
import random
from datetime import UTC, datetime, timedelta

from tests.helpers import create_df
from threadtone.sources.dataset import TABLE_SCHEMAS

YEAR_START, YEAR_END = 1672531200, 1704067200

POSITIVE_WORDS = ["good", "Great!", "good.", "ÉTÉ", "lit", "😀"]
NEGATIVE_WORDS = ["bad", "AWFUL,", "don't", "плохо", "meh"]
NEUTRAL_WORDS = [
    "the",
    "THE",
    "the.",
    "is",
    "",
    "",
    "?!",
    "a\tb",
    "x\ny",
    "it’s",
    "é",
    "so so",
    "5/5",
    "\n",
]
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "   ",
    "!!!",
    "! ?",
    "the",
    "[removed]",
    "[deleted]",
    "[Removed]",
    "[removed] ",
    "unheard",
]
COMMUNITIES = ["Films", "FILMS", "films", "films ", "Café", "", None]
TOPICS = [
    "cat",
    "CAT cat",
    "dog, cat",
    "cat dog",
    "café",
    "cafe",
    "ca",
    "?!",
    " ",
    "2",
    "cat unheard",
    "猫",
]
TITLE_TERMS = ["cat", "Cat!", "cats", "dog", "dog-cat", "café", "2", "猫", "and"]
QUOTAS = [None, -1, 0, 1, 2, 5, 20, 40, 2**31 - 1]
EDGE_CASE_TIMESTAMPS = [None, math.nan, math.inf, -math.inf, 1e18, -1.5, 0.0]
STATUSES = ["CREATED", "FETCHING MESSAGES", "CALLED SPARK", "FAILED"]
GUIDS = [f"JOB-{number:02X}" for number in range(40)]
MALFORMED_LINES = [
    "",
    " ",
    "null",
    "42",
    "[]",
    '[{"overall": 5, "reviewText": "good"}]',
    '{"overall": 5, "reviewText": "cut',
    '{"overall": 5, "reviewText": "good"} trailing',
    '{"overall": 5, "reviewText": "good"}{"overall": 1}',
    '{"overall": 5, "reviewText": "good"},"k":1',
    '{"overall": 1, "reviewText": "bad"},"record":{"overall": 5, "reviewText": "good"}',
    '{}},"sealed":{"k":{"overall": 5, "reviewText": "good"}',
    '{"overall": "5", "reviewText": "good"}',
    '{"overall": true, "reviewText": "good"}',
    '{"overall": 5, "reviewText": 5}',
    '{"overall": 5, "reviewText": ["good"]}',
    "{'overall': 5, 'reviewText': 'good'}",
]
CSV_HEADER = "job_guid,created,subreddit,awards,ups,downs,score,gilded,body"
CSV_FIELDS = [
    "",
    "7",
    "😀",
    " 7",
    "12",
    '""',
    '"a,b"',
    '"say ""hi"""',
    '""""',
    "back\\slash",
    '"end\\"',
    "#x",
    "null",
]


def write_edge_case_data(spark, output_dir, seed=0):
    generator = _TestDataGenerator(seed)
    for name, schema in TABLE_SCHEMAS.items():
        records = getattr(generator, name)()
        generator.shuffle(records)
        create_df(spark, schema, records).coalesce(2).write.parquet(
            f"{output_dir}/{name}.parquet"
        )


class _TestDataGenerator(random.Random):
    """Random record generator with one method per table."""

    def text(self, positive=None):
        if self.random() < 0.2:
            return self.choice(EDGE_CASE_TEXTS)
        sentiment_words = (
            POSITIVE_WORDS
            if (self.random() < 0.5 if positive is None else positive)
            else NEGATIVE_WORDS
        )
        slang = (
            ["zing" if sentiment_words is POSITIVE_WORDS else "blargh"] * 6
            if positive is None
            else []
        )
        rare_words = [f"rare{self.randrange(40)}"] * 3
        return " ".join(
            self.choices(
                sentiment_words * 5
                + POSITIVE_WORDS
                + NEGATIVE_WORDS
                + NEUTRAL_WORDS
                + slang
                + rare_words,
                k=self.randint(1, 9),
            )
        )

    def instant(self):
        return datetime(2023, 3, 25, 23, tzinfo=UTC) + timedelta(
            minutes=20 * self.randrange(9), microseconds=999
        )

    def guid(self):
        guid = self.choice([GUIDS[2]] * 15 + GUIDS[:30] + ["NO-JOB", f"{GUIDS[1]} "])
        return guid.lower() if self.random() < 0.1 else guid

    def with_repeats(self, records):
        return records + self.choices(records, k=len(records) // 8)

    def review_lines(self):
        def make_valid_line():
            record = {
                "overall": self.choice([1, 2.0, 3, 4.5, 5e0, None]),
                "reviewText": self.text(),
            }
            record.pop(self.choice(["overall", "reviewText", *"------"]), None)
            return json.dumps(
                {"Overall": "x", "extra": {"overall": "n/a"}, **record},
                ensure_ascii=self.random() < 0.5,
            )

        long_lines = [
            json.dumps({"overall": 5, "reviewText": "😀" * size})
            for size in (8000, 8001)
        ]
        files = {
            "sound.jsonl": self.with_repeats([make_valid_line() for _ in range(40)])
            + long_lines,
            "007": [make_valid_line(), ' {"overall":\r4, "reviewText": ""} '],
            "a b+c=d%20/é.jsonl": [make_valid_line(), "{}"],
            "_damaged.jsonl": [make_valid_line() for _ in range(10)] + MALFORMED_LINES,
        }
        lines = [(name, line) for name, content in files.items() for line in content]
        self.shuffle(lines)
        return [(index**3 - 50, *line) for index, line in enumerate(lines)]

    def reviews(self):
        ratings = [0.0, 1.0, 2.0, 2.5, 3.5, 4.0, 5.0, 5.0, 7.0, None, math.nan]
        records = [
            (self.choice(ratings), self.text(), self.choice(["toys", "Toys", None]))
            for _ in range(90)
        ]
        records += [
            (5.0, "😀" * 8000, None),
            (1.0, "bad " * 2001, None),
            *[(math.nan, None, None)] * 2,
        ]
        return [
            (index * 7 - 100, *review)
            for index, review in enumerate(self.with_repeats(records))
        ]

    def training_texts(self):
        labels = self.choices([1, 1, 1, 0, 0, 0, 2, -1, None], k=300)
        return [
            (index * 3 - 200, self.text(label == 1), label)
            for index, label in enumerate(labels)
        ]

    def requests(self):
        return [
            (
                index * 2 - 10,
                self.choice(COMMUNITIES),
                self.choice([*TOPICS, "", None]),
                self.choice(QUOTAS),
            )
            for index in range(50)
        ]

    def jobs(self):
        return [
            (
                index,
                guid,
                self.instant() + timedelta(days=270 if index % 3 else 0),
                self.choice([None, self.instant()]),
                STATUSES[index % 4],
                self.choice(COMMUNITIES[:-1]),
                self.choice([*TOPICS, "cat", "cat", '"cat" \\ \t\x01']),
                self.choice(QUOTAS),
            )
            for index, guid in enumerate(GUIDS)
        ]

    def threads(self):
        def make_thread(index):
            boundary_timestamps = [
                YEAR_START,
                YEAR_END,
                YEAR_START - 0.5,
                YEAR_END + 0.5,
                *EDGE_CASE_TIMESTAMPS,
            ]
            created_utc = (
                self.choice(boundary_timestamps)
                if self.random() < 0.15
                else YEAR_START + 1000
            )
            title = (
                " ".join(self.choices(TITLE_TERMS, k=self.randrange(7)))
                if index % 50
                else None
            )
            return (
                f"t{index}",
                self.choice(COMMUNITIES + ["films"] * 12),
                title,
                created_utc,
            )

        return self.with_repeats([make_thread(index) for index in range(600)])

    def comment(self):
        created_utc = (
            YEAR_START
            + 1000
            + self.choice([1800, 3600, 3600.25, 500_000]) * self.randrange(-1, 12)
        )
        community = self.choice(COMMUNITIES)
        return {
            "author": self.choice(
                [
                    None,
                    "[deleted]",
                    "",
                    "Ann",
                    "ann",
                    *(f"user{index}" for index in range(25)),
                ]
            ),
            "body": self.text(),
            "score": self.choice([None, -3, 0, 1, 1, 2, 2, 2, 9, 2**31 - 1]),
            "ups": self.choice([None, 3]),
            "downs": 1,
            "gilded": 0,
            "total_awards_received": 2,
            "created_utc": (
                self.choice(EDGE_CASE_TIMESTAMPS)
                if self.random() < 0.1
                else created_utc
            ),
            "permalink": f"/c/{self.randrange(1000)}",
            "subreddit_name_prefixed": None if community is None else f"r/{community}",
        }

    def raw_comments(self):
        parents = {
            index: self.choice([None, None, -1, *range(index)[-6:]])
            for index in range(400)
        }
        # Add a long reply chain, a self-referencing comment, and two cycles, one with a chain of descendants.
        parents |= {index: index - 1 for index in range(100, 170)}
        parents |= {200: 200, 210: 211, 211: 210, 300: 311} | {
            index: index - 1 for index in range(301, 330)
        }

        def make_snapshot(index, retrieved_utc):
            return {
                "comment_id": f"c{index}",
                "thread_id": f"t{self.choice([1, self.randrange(620), self.randrange(620)])}",
                "parent_id": None if parents[index] is None else f"c{parents[index]}",
                "depth": self.choice([None, -1, 0, 0, 1, 2, 3, 4]),
                "retrieved_utc": retrieved_utc,
                **self.comment(),
            }

        snapshots = [
            make_snapshot(index, retrieved_utc)
            for index in parents
            for retrieved_utc in range(self.choice([1, 1, 1, 3]))
        ]
        return self.with_repeats(snapshots)

    def thread_trees(self):
        def make_siblings(levels):
            if self.random() < 0.1:
                return None
            return [
                self.choice([None, {"comment_id": "stub"}, *[make_node(levels)] * 8])
                for _ in range(self.randrange(4))
            ]

        def make_node(levels):
            replies = {"replies": make_siblings(levels - 1)} if levels > 1 else {}
            return {
                "comment_id": f"n{self.randrange(10_000)}",
                **self.comment(),
                **replies,
            }

        return self.with_repeats(
            [(f"t{index}", make_siblings(5)) for index in range(16)]
        )

    def messages(self):
        def make_message():
            return {
                **self.comment(),
                "job_guid": self.guid(),
                "score": self.choice([-2, 0, 1, 2**31 - 1]),
                "created": self.choice([None, *[self.instant()] * 6]),
                "permalink": self.choice([None, *[f"/c/{self.randrange(4000)}"] * 6]),
            }

        messages = [make_message() for _ in range(300)]
        shared_messages = [
            {**message, "job_guid": guid}
            for message in messages[:3]
            for guid in GUIDS[20:26]
        ]
        return self.with_repeats(
            [
                *messages,
                *shared_messages,
                {"job_guid": GUIDS[34], "score": 1, "body": "unheard"},
            ]
        )

    def status_updates(self):
        statuses = [*STATUSES * 4, "DELETED", "deleted"]
        updates = [
            (
                self.guid(),
                self.choice(statuses),
                index * 5 - 100,
                self.choice([None, *[self.instant()] * 5]),
            )
            for index in range(120)
        ]
        return self.with_repeats(updates)

    def job_results(self):
        return self.with_repeats(
            [(self.guid(), self.choice([0, 1, 1, 1])) for _ in range(30)]
        )

    def csv_lines(self):
        def make_lines():
            random_lines = [
                ",".join(self.choices(CSV_FIELDS, k=self.choice([1, 6, 7, 9, 9, 11])))
                for _ in range(30)
            ]
            return self.with_repeats(
                [*random_lines, "", "  ", "\t", CSV_HEADER, '"one\rtwo",a\rb,c\r', "\r"]
            )

        lines = [
            (name, line)
            for name in ("one.csv", "two.csv")
            for line in [CSV_HEADER, *make_lines()]
        ]
        return [
            (index * 3, *line)
            for index, line in enumerate([*lines, ("bare.csv", CSV_HEADER)])
        ]
