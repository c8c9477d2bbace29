"""Edge-case texts and helpers for building small document DataFrames."""

import base64
import random

from tests.helpers import create_df

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n",
    " \t\r\n\x0b\x0c ",
    "x",
    "Two words",
    "  leading,  doubled and trailing spaces   ",
    "line\nline\n\n \nline\r\nline\r\nlast\n ",
    "It's 1,234.5 o'clock; they'LL say don't!!",
    "Grüße, École, ΟΔΟΣ ΟΔΟΣ, İstanbul, ﬁn, e\u0301 \u0301 привет мир",
    "日本語のテキスト。\u3000 no\u00a0 break \u2003 em \x85 next \x1c \u180e \ufeffmark",
    "👩\u200d👩\u200d👧 🙂🙂 \U0010fffd \x00 nul \ufffd",
    "<|endoftext|> a\n <|endoftext|><|startoftext|> <s> </s><unk> <0x41> <|endoftext",
    "▁ a▁ ▁▁ b ▁",
    "a" * 3000,
    " " * 500 + "x" + "=" * 777,
    "ab" * 2000 + "c",
    "one two three " * 400,
]

_FRAGMENTS = [
    *"aaeeinorst    \n\t.,'-019AÉßя中🙂▁\u00a0\u2009\u0301",
    "the",
    "ing",
    "'s",
    "'re",
    "  ",
    "<|endoftext|>",
]


def generate_fuzz_texts(count, seed=0):
    """Generate short random texts that mix letters, whitespace, punctuation and special tokens."""
    rng = random.Random(seed)
    return ["".join(rng.choices(_FRAGMENTS, k=rng.randrange(40))) for _ in range(count)]


def generate_base64_blob(size, seed=0):
    """Generate base64-encoded random bytes, like an image embedded in a web page."""
    return base64.b64encode(random.Random(seed).randbytes(size)).decode()


def generate_prose(
    seed, num_words=120, syllables=("ta", "ne", "ri", "so", "mu", "lek", "an", "vor")
):
    """Generate sentences of synthetic words built from ``syllables``."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    ]
    sentences = (
        " ".join(words[start : start + 10]).capitalize() + "."
        for start in range(0, num_words, 10)
    )
    return "\n".join(sentences)


def create_documents_df(spark, texts, partitions=2):
    """Create a documents DataFrame from ``texts``, with sequential IDs starting at 0."""
    return create_documents_with_ids(spark, enumerate(texts)).coalesce(partitions)


def create_documents_with_ids(spark, pairs):
    """Create a documents DataFrame from (ID, text) pairs. The other columns are null where the text is null."""
    records = [
        (doc_id, text, None, text and "web", None if text is None else len(text))
        for doc_id, text in pairs
    ]
    return create_df(spark, DOCUMENTS_SCHEMA, records)


def collect_column(df, column):
    """Collect a column's values, ordered by ``doc_id``."""
    return [
        row[1]
        for row in sorted(df.select("doc_id", column).collect(), key=lambda row: row[0])
    ]


def collect_spans(df):
    return [[tuple(span) for span in spans] for spans in collect_column(df, "spans")]
