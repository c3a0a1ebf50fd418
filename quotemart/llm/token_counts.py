"""Per-document WordPiece token counts, for sizing a corpus without fully tokenizing it."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from quotemart.llm.arrays import get_binary_buffers, distinct_values, counts_to_offsets
from quotemart.llm.longest_match import LongestMatchAutomaton
from quotemart.llm.texts import (
    CHUNK_BYTES,
    TextBatch,
    select_id_and_text,
    chunk_batches,
)

# The WordPiece continuation prefix and the SentencePiece word-start prefix.
CONTINUATION, WORD_START = "##", "▁"


def read_vocabulary(path: str) -> list[str]:
    """Read word pieces from a text file (one per line) or a SentencePiece ``.model`` file.

    A SentencePiece piece without the word-start prefix becomes a ``##`` piece; if it is a single
    character, it may also start a word. Control, unknown and byte pieces are skipped.
    """
    if not path.endswith(".model"):
        return Path(path).read_text("utf-8").split()
    model = SentencePieceProcessor(model_file=path)
    vocabulary = set()
    for piece_id in range(model.get_piece_size()):
        if (
            model.is_control(piece_id)
            or model.is_unknown(piece_id)
            or model.is_byte(piece_id)
        ):
            continue
        piece = model.id_to_piece(piece_id)
        if piece.startswith(WORD_START) or len(piece) == 1:
            vocabulary.add(piece.removeprefix(WORD_START))
        if not piece.startswith(WORD_START):
            vocabulary.add(CONTINUATION + piece)
    return sorted(vocabulary - {""})


def build_automaton(vocabulary: Iterable[str]) -> LongestMatchAutomaton:
    """Build a matcher where any piece can start a word verbatim and ``##`` pieces can continue one."""
    pieces = [piece.encode() for piece in vocabulary]
    prefix = CONTINUATION.encode()
    continuations = (
        piece.removeprefix(prefix) for piece in pieces if piece.startswith(prefix)
    )
    return LongestMatchAutomaton(pieces, continuations)


def count_tokens(docs: DataFrame, vocabulary: Iterable[str]) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``n_tokens`` and ``n_unknown`` for each input row.

    Words are split by greedy longest match against ``vocabulary``, with no limit on word length. A
    word that cannot be tokenized counts as one unknown token, which is included in ``n_tokens``.
    Null or blank texts have zero counts. Rows are counted independently regardless of their ids, in
    a single pass without a shuffle. Other columns are ignored.
    """
    automaton = build_automaton(vocabulary)

    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunk_batches(batches, 4 * CHUNK_BYTES):
            texts = TextBatch(chunk["text"])
            distinct_words, word_indices = distinct_values(texts.words())
            piece_counts = automaton.count(*get_binary_buffers(distinct_words))[
                word_indices
            ]
            bounds = counts_to_offsets(texts.word_counts)
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"],
                    "n_words": texts.word_counts,
                    "n_tokens": np.diff(
                        counts_to_offsets(np.maximum(piece_counts, 1))[bounds]
                    ),
                    "n_unknown": np.diff(
                        np.flatnonzero(piece_counts == 0).searchsorted(bounds)
                    ),
                }
            )

    schema = "doc_id long, n_words long, n_tokens long, n_unknown long"
    return select_id_and_text(docs).mapInArrow(count_partition, schema)
