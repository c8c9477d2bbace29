"""Count SentencePiece BPE tokens without materializing them.

The symbols of a word form a linked list, and a heap holds the adjacent pairs that form a vocabulary piece.
The lowest-rank pair is merged until none remain. The token count is the symbol count minus the merge count.
"""

from heapq import heapify, heappop, heappush

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from threadtone.llm.batches import (
    make_batch_udf,
    cache_per_worker,
    segment_sums,
    pad_texts,
)
from threadtone.llm.columns import to_valid_text
from threadtone.llm.words import WordCache, are_tokens_preserved

_SPACE_MARKER = "▁"


def count_tokens(docs: DataFrame, model_path: str, text_col: str = "text") -> DataFrame:
    """Add ``n_tokens``, the token count of each full text under a SentencePiece BPE model with byte fallback.

    BOS and EOS tokens are not counted, and their literal forms are treated as ordinary text. A null or
    empty text counts as 0. Among pairs of equal rank, the leftmost merges first. Rows are independent;
    other columns pass through, and an existing ``n_tokens`` column is replaced.
    """
    get_counter = cache_per_worker(
        docs.sparkSession, _TokenCounter, _load_ranks(model_path)
    )
    count_udf = make_batch_udf("bigint", get_counter, WordCache.SLICE_SIZE)
    return docs.withColumn("n_tokens", count_udf(to_valid_text(text_col)))


def _load_ranks(path: str) -> dict[str, int]:
    """Load the merge rank of each non-reserved piece. Pieces with equal scores share a rank."""
    model = SentencePieceProcessor(model_file=path)
    reserved_checks = (
        model.is_control,
        model.is_unknown,
        model.is_byte,
        model.is_unused,
    )
    normal_ids = (
        id_
        for id_ in range(len(model))
        if not any(check(id_) for check in reserved_checks)
    )
    scores = {model.id_to_piece(id_): model.get_score(id_) for id_ in normal_ids}
    rank_by_score = {
        score: rank
        for rank, score in enumerate(sorted(set(scores.values()), reverse=True))
    }
    ranks = {piece: rank_by_score[score] for piece, score in scores.items()}

    # SentencePiece does not expose the model's configuration, so probe its behaviour instead.
    probe = " Unbelievably  ﬁne\tcounterexamples, 1234 \U0010fffd "
    is_supported = (
        model.normalize(probe) == f" {probe}".replace(" ", _SPACE_MARKER)
        and set("".join(ranks)) <= ranks.keys()
        and are_tokens_preserved([piece.replace(_SPACE_MARKER, " ") for piece in ranks])
        and _TokenCounter(ranks)(pa.array([probe]))[0].as_py()
        == len(model.encode(probe))
    )
    if not is_supported:
        raise ValueError(
            f"{path} is not a BPE model with byte fallback that leaves text unchanged."
        )
    return ranks


class _TokenCounter:
    """Counts the tokens of each text in a batch."""

    def __init__(self, ranks: dict[str, int]):
        self._ranks = ranks
        self._alphabet = {piece for piece in ranks if len(piece) == 1}
        at_numbers = are_tokens_preserved(list(ranks), at_numbers=True)
        self._memo = WordCache(
            lambda words: map(self._count_word, words), pa.int64(), at_numbers
        )

    def __call__(self, texts: pa.Array) -> pa.Array:
        # The model prepends a space to every non-empty text.
        counts, bounds = self._memo.per_word(
            pc.if_else(pc.equal(texts, ""), texts, pad_texts(texts, " ", ""))
        )
        return pa.array(segment_sums(counts.to_numpy(), bounds))

    def _count_word(self, word: str) -> int:
        word = word.replace(" ", _SPACE_MARKER)
        if self._alphabet.issuperset(word):
            num_symbols = len(word)
        else:
            num_symbols = sum(
                1 if character in self._alphabet else len(character.encode())
                for character in word
            )
        return num_symbols - self._count_merges(word)

    def _count_merges(self, word: str) -> int:
        """Count BPE merges. Symbols are indexed by start offset; ``ends`` holds their end, or 0 once merged away."""
        get_rank, size = self._ranks.get, len(word)
        ends = list(range(1, size + 1))
        prev_starts = list(range(-1, size))
        heap = [
            (rank, i, i + 1, i + 2)
            for i in range(size - 1)
            if (rank := get_rank(word[i : i + 2])) is not None
        ]
        heapify(heap)
        num_merges = 0
        while heap:
            _, start, middle, end = heappop(heap)
            if ends[start] != middle or ends[middle] != end:
                continue
            num_merges += 1
            ends[start], ends[middle], prev_starts[end] = end, 0, start
            prev_start = prev_starts[start]
            if prev_start >= 0 and (rank := get_rank(word[prev_start:end])) is not None:
                heappush(heap, (rank, prev_start, start, end))
            if end < size and (rank := get_rank(word[start : ends[end]])) is not None:
                heappush(heap, (rank, start, end, ends[end]))
        return num_merges
