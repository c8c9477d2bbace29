"""Pack documents into training sequences by concatenating their tokens and splitting at a fixed length.

The first pass tokenizes and assigns task-local token offsets starting at 0. Prefix sums over the
per-task totals convert these to global offsets, which the second pass uses to split the token stream
into sequences. Neither texts nor tokens are shuffled, and only the last sequence can be short.

Token ids are stored as little-endian unsigned 32-bit integers, the format that a trainer memory-maps.
"""

import os
import re
from collections.abc import Iterator
from functools import partial
from struct import pack

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    broadcast,
    call_function,
    col,
    collect_list,
    concat,
    explode,
    greatest,
    least,
    lit,
    repeat,
    sequence,
    sort_array,
    struct,
    substring,
    transform,
    unhex,
    when,
)
from tokenizers import Tokenizer

from threadtone.llm.batches import (
    sizes_to_bounds,
    flatten_bytes,
    cache_per_worker,
    iter_slices,
    pad_texts,
)
from threadtone.llm.columns import to_valid_text
from threadtone.llm.words import WordCache, are_tokens_preserved
from threadtone.scratch import materialize
from threadtone.session import temporary_setting

SEQUENCE_LENGTH = 4096
_ID_BYTES = 4
_PLAIN_WORD_PATTERN = re.compile(r"[ \n][A-Za-zÀ-ÖØ-öø-ÿ]+")


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    sequence_length: int = SEQUENCE_LENGTH,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Concatenate all documents, each terminated by ``end_id``, and split them into pieces at sequence boundaries.

    A piece covers ``length`` of a document's ``doc_tokens`` tokens, beginning at token ``start``. It is
    located at ``offset`` in sequence ``sequence_id``, and ``ids`` holds its token ids. ``tokenizer_path``
    must be a ``tokenizers`` library file whose tokens do not cross word boundaries.

    Documents keep the input partition order. A null or empty text yields only ``end_id``, and a long
    text spans multiple sequences. Every row is packed, including duplicates and rows with a null id.
    Other columns are ignored, and empty input produces no pieces.
    """
    if sequence_length < 1:
        raise ValueError("A sequence must hold at least one token.")
    # Several copies of each batch are held off-heap, so limit Arrow batches to one slice.
    with temporary_setting(
        docs.sparkSession,
        "spark.sql.execution.arrow.maxBytesPerBatch",
        WordCache.SLICE_SIZE,
    ):
        # Materialize the first pass so task-local offsets stay stable if executors are lost later.
        tokens = materialize(
            _tokenize(docs.select(doc_id, to_valid_text(text)), tokenizer_path, end_id),
            "tokens",
        )
    task_totals = tokens.groupBy("task").agg(F.sum("doc_tokens").alias("total"))
    task_offsets = task_totals.select(
        "task",
        (F.sum("total").over(Window.orderBy("task")) - col("total")).alias("base"),
    )

    doc_start = col("base") + col("first_in_task")
    doc_end = doc_start + col("doc_tokens")
    sequence_start = col("sequence_id") * sequence_length
    sequence_ids = sequence(
        *(
            call_function("div", offset, lit(sequence_length))
            for offset in (doc_start, doc_end - 1)
        )
    )
    piece_start = greatest(doc_start, sequence_start)
    piece_end = least(doc_end, sequence_start + sequence_length)
    start = piece_start - doc_start
    length = piece_end - piece_start
    # Safe to broadcast: one offset per first-pass task is less than Spark's own per-task metadata.
    return (
        tokens.join(broadcast(task_offsets), "task")
        .withColumn("sequence_id", explode(sequence_ids))
        .select(
            "doc_id",
            start.alias("start"),
            length.alias("length"),
            "doc_tokens",
            "sequence_id",
            (piece_start - sequence_start).alias("offset"),
            substring("ids", start * _ID_BYTES + 1, length * _ID_BYTES).alias("ids"),
        )
    )


def assemble_sequences(
    pieces: DataFrame, pad_id: int, sequence_length: int = SEQUENCE_LENGTH
) -> DataFrame:
    """Aggregate pieces into one row per ``sequence_id`` with ``ids``, unpadded ``n_tokens`` and ``boundaries``.

    The boundaries give each document's position, for cross-document attention masking. A short
    sequence is padded to ``sequence_length`` unless its length is a power of two.
    """
    boundary_columns = ("offset", "length", "doc_id", "start")
    sequences = pieces.groupBy("sequence_id").agg(
        sort_array(collect_list(struct(*boundary_columns, "ids"))).alias("pieces"),
        F.sum("length").alias("n_tokens"),
    )
    pad_length = when(
        bit_count("n_tokens") > 1, sequence_length - col("n_tokens")
    ).otherwise(0)
    padding = unhex(repeat(lit(pack("<I", pad_id).hex()), pad_length.cast("int")))
    ids = aggregate(
        "pieces.ids", lit(b""), lambda acc, piece_ids: concat(acc, piece_ids)
    )
    boundaries = transform("pieces", lambda piece: piece.dropFields("ids")).alias(
        "boundaries"
    )
    return sequences.select(
        "sequence_id", concat(ids, padding).alias("ids"), "n_tokens", boundaries
    )


def _tokenize(texts: DataFrame, tokenizer_path: str, end_id: int) -> DataFrame:
    get_encoder = cache_per_worker(
        texts.sparkSession, _build_word_encoder, _load_tokenizer(tokenizer_path)
    )

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        total_tokens = 0
        for batch in batches:
            row_offset = 0
            for text_slice in iter_slices(batch[1], WordCache.SLICE_SIZE):
                ids = pad_texts(
                    get_encoder().joined(text_slice), b"", pack("<I", end_id)
                )
                token_counts = np.diff(flatten_bytes(ids)[1]) // _ID_BYTES
                token_offsets = total_tokens + sizes_to_bounds(token_counts)
                yield pa.record_batch(
                    {
                        "doc_id": batch[0].slice(row_offset, len(text_slice)),
                        "task": np.full(
                            len(text_slice), TaskContext.get().partitionId(), np.int32
                        ),
                        "first_in_task": token_offsets[:-1],
                        "doc_tokens": token_counts,
                        "ids": ids.cast(pa.binary()),
                    }
                )
                row_offset = row_offset + len(text_slice)
                total_tokens = token_offsets[-1]

    schema = f"doc_id {texts.dtypes[0][1]}, task int, first_in_task bigint, doc_tokens bigint, ids binary"
    return texts.mapInArrow(tokenize_partition, schema)


def _load_tokenizer(path: str) -> str:
    """Check that a tokenizer can be applied word by word, and return its JSON with truncation and padding disabled."""
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    added_tokens = "".join(
        token.content for token in tokenizer.get_added_tokens_decoder().values()
    )
    sample_text = (
        f"It's a  test, no?!\n\nOf 12.5% e.g.\nA&B; x:y #z {added_tokens} ending.\n"
    )
    encoded_by_word = WordCache(partial(_encode_words, tokenizer), pa.binary()).joined(
        pa.array([sample_text])
    )
    if encoded_by_word[0].as_py() != _encode(tokenizer, sample_text).tobytes():
        raise ValueError(f"The tokens of {path} reach from one word into the next.")
    return tokenizer.to_str()


def _build_word_encoder(definition: str) -> WordCache:
    # Disable tokenizer parallelism, since Spark already runs one task per core.
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    tokenizer = Tokenizer.from_str(definition)
    return WordCache(
        partial(_encode_words, tokenizer), pa.binary(), _separates_numbers(tokenizer)
    )


def _separates_numbers(tokenizer: Tokenizer) -> bool:
    """Return whether a digit following a letter always starts a new token."""
    pre_tokenizer = tokenizer.pre_tokenizer
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    return (
        pre_tokenizer is not None
        and [piece for piece, _ in pre_tokenizer.pre_tokenize_str("a1")] == ["a", "1"]
        and not any(token.single_word for token in added_tokens)
        and are_tokens_preserved(
            [token.content for token in added_tokens], at_numbers=True
        )
    )


def _encode(tokenizer: Tokenizer, text: str) -> np.ndarray:
    return np.array(
        tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, "<u4"
    )


def _encode_words(tokenizer: Tokenizer, words: list[str]) -> list[bytes]:
    """Encode each word, batching plain alphabetic words into one period-delimited string to reduce call overhead."""
    plain_words = list(filter(_PLAIN_WORD_PATTERN.fullmatch, words))
    ids = _encode(tokenizer, ".".join([*plain_words, ""]))
    delimiter_offsets = (_ID_BYTES * np.flatnonzero(ids == ids[-1:])).tolist()
    id_bytes = ids.tobytes()
    ids_by_word = {
        word: id_bytes[prev_end + _ID_BYTES : end]
        for word, prev_end, end in zip(
            plain_words, [-_ID_BYTES, *delimiter_offsets], delimiter_offsets
        )
    }
    if len(delimiter_offsets) != len(plain_words) or len(_encode(tokenizer, ".")) != 1:
        ids_by_word.clear()
    return [
        ids_by_word.get(word) or _encode(tokenizer, word).tobytes() for word in words
    ]
