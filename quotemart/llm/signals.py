"""Language-agnostic quality signals that measure how closely a text resembles prose.

Each signal maps a batch of texts to one integer per text. Words, lines and n-grams are compared by
their 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

from quotemart.llm.arrays import GOLDEN_RATIO_64, find_equal_runs
from quotemart.llm.texts import TextBatch, mask_to_spans, window_hashes

REPEAT_WINDOW = 5

# Markup and decoration characters, and sentence punctuation.
SYMBOLS = b"#*$%&|<>"
SENTENCE_MARKS = b".,;:?"


def _make_char_counter(characters: bytes) -> Callable[[TextBatch], np.ndarray]:
    def count_chars(texts: TextBatch) -> np.ndarray:
        mask = np.zeros(len(texts.data), bool)
        for character in characters:
            mask |= texts.data == character
        return texts.count_bytes(mask)

    return count_chars


def _in_char_range(data: np.ndarray, first: str, last: str) -> np.ndarray:
    return data - ord(first) <= ord(last) - ord(first)


def _count_by_text(texts: TextBatch, text_indices: np.ndarray) -> np.ndarray:
    return np.bincount(text_indices, minlength=len(texts))


def _group_equal_hashes(
    hashes: np.ndarray, text_indices: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Group equal hashes within each text, returning the sort order, run starts and run lengths."""
    keys = hashes + text_indices.view(np.uint64) * GOLDEN_RATIO_64
    order = np.argsort(keys)
    return order, *find_equal_runs(keys[order])


def _count_word_chars(texts: TextBatch) -> np.ndarray:
    return texts.count_bytes(texts.in_word & (texts.data & 0xC0 != 0x80))


def _find_nonblank_lines(texts: TextBatch) -> tuple[np.ndarray, np.ndarray]:
    starts, ends = mask_to_spans(texts.data != ord("\n"))
    has_word = np.logical_or.reduceat(texts.in_word, starts)
    return starts[has_word], ends[has_word]


def _count_duplicate_lines(texts: TextBatch) -> np.ndarray:
    starts, ends = _find_nonblank_lines(texts)
    text_indices = texts.text_at(starts)
    order, run_starts, _ = _group_equal_hashes(texts.hashes(starts, ends), text_indices)
    return _count_by_text(texts, np.delete(text_indices[order], run_starts))


def _count_repeated_ngram_words(texts: TextBatch) -> np.ndarray:
    text_indices = texts.word_owners
    ngram_hashes = window_hashes(texts.word_hashes, REPEAT_WINDOW)
    starts = np.flatnonzero(
        text_indices[: len(ngram_hashes)] == text_indices[REPEAT_WINDOW - 1 :]
    )
    order, _, counts = _group_equal_hashes(ngram_hashes[starts], text_indices[starts])
    repeat_starts = starts[order[np.repeat(counts > 1, counts)]]
    covered = np.zeros(len(text_indices), bool)
    for offset in range(REPEAT_WINDOW):
        covered[repeat_starts + offset] = True
    return _count_by_text(texts, text_indices[covered])


def _count_consecutive_repeats(texts: TextBatch) -> np.ndarray:
    hashes = texts.word_hashes
    text_indices = texts.word_owners
    is_repeat = (hashes[1:] == hashes[:-1]) & (text_indices[1:] == text_indices[:-1])
    return _count_by_text(texts, text_indices[1:][is_repeat])


def _top_word_count(texts: TextBatch) -> np.ndarray:
    order, run_starts, counts = _group_equal_hashes(
        texts.word_hashes, texts.word_owners
    )
    max_counts = np.zeros(len(texts), np.int64)
    np.maximum.at(max_counts, texts.word_owners[order[run_starts]], counts)
    return max_counts


def _count_non_alpha_words(texts: TextBatch) -> np.ndarray:
    is_letter = _in_char_range(texts.data | 0x20, "a", "z") | (texts.data >= 0x80)
    starts, ends = texts.word_spans
    is_candidate = ~is_letter[starts]
    starts = starts[is_candidate]
    ends = ends[is_candidate]
    has_letter = np.logical_or.reduceat(
        is_letter, np.column_stack([starts, ends]).ravel()
    )[::2]
    return texts.count_per_text(starts[~has_letter])


SIGNALS: dict[str, Callable[[TextBatch], np.ndarray]] = {
    "n_words": lambda texts: texts.word_counts,
    # Code points in words.
    "word_chars": _count_word_chars,
    "n_symbols": _make_char_counter(SYMBOLS),
    "n_sentence_marks": _make_char_counter(SENTENCE_MARKS),
    "n_exclamations": _make_char_counter(b"!"),
    "n_capitals": lambda texts: texts.count_bytes(_in_char_range(texts.data, "A", "Z")),
    "n_digits": lambda texts: texts.count_bytes(_in_char_range(texts.data, "0", "9")),
    # Non-blank lines, and how many of them duplicate an earlier line.
    "n_lines": lambda texts: texts.count_per_text(_find_nonblank_lines(texts)[0]),
    "n_dup_lines": _count_duplicate_lines,
    # Words covered by a repeated 5-gram, including its first occurrence.
    "n_repeat_words": _count_repeated_ngram_words,
    # Words identical to the preceding word.
    "n_echoes": _count_consecutive_repeats,
    "top_word_count": _top_word_count,
    # Words containing only ASCII digits and punctuation.
    "n_letterless": _count_non_alpha_words,
}


class LazySignals(dict):
    """Signals for a batch of ``texts``, keyed by name, computed on first access and cached."""

    def __init__(self, texts: TextBatch, cached: dict[str, np.ndarray] | None = None):
        super().__init__(cached or {})
        self.texts = texts

    def __missing__(self, name: str) -> np.ndarray:
        self[name] = SIGNALS[name](self.texts)
        return self[name]

    def select(self, mask: np.ndarray) -> LazySignals:
        """Return the signals for the texts selected by ``mask``, preserving cached values."""
        cached = {name: values[mask] for name, values in self.items()}
        return type(self)(self.texts.select(mask), cached)
