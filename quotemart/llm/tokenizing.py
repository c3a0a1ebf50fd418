"""Tokenize full texts with a ``tokenizers`` file, caching the token ids of repeated words.

A byte-level BPE tokenizer pre-tokenizes text with a fixed regex before merging bytes, so a text can
be split at any guaranteed regex boundary and the resulting *fragments* encoded independently. Most
fragments are repeats, which each Python worker serves from a cache. Other tokenizer types encode
each text whole. Both paths produce the same ids as the library.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from quotemart.llm.arrays import (
    GOLDEN_RATIO_64,
    to_binary_array,
    get_binary_buffers,
    distinct_values,
    numbers,
    counts_to_offsets,
    concat_ranges,
)
from quotemart.llm.texts import Spans, chunk_batches

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"

_SPLIT_BATCH_SIZE = 1 << 17
_ENCODE_BATCH_SIZE = 256

# Per-worker cache size: 32 MB of slots and 32 MB of token ids.
_SLOT_BITS = 20
_KEY_BYTES = 24
_POOLED_IDS = 8 << 20
_KEY_MASKS = (255 * np.tri(_KEY_BYTES + 1, _KEY_BYTES, -1, np.uint8)).view(np.uint64)

# Byte-level alphabet: visible bytes map to themselves, all others to code points from 256 upward.
_NON_PRINTABLE_MASK = np.array(
    [byte == 0x20 or not chr(byte).isprintable() for byte in range(256)]
)
_BYTE_LEVEL_ALPHABET = np.where(
    _NON_PRINTABLE_MASK, 255 + np.cumsum(_NON_PRINTABLE_MASK), np.arange(256)
).astype("<u2")

# An optional space followed by Latin, Greek or Cyrillic letters; never split by the pre-tokenizer.
_PLAIN_WORD_PATTERN = r"\A ?[A-Za-zÀ-ÖØ-öø-ȟΑ-ΡΣ-ώЀ-ҁ]+\z"

EncodedBatch = tuple[pa.Array, np.ndarray, np.ndarray]


def vocabulary_path(name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in ``directory`` (default: ``$TOKENIZER_DIR``)."""
    return str(Path(directory or os.environ[TOKENIZER_DIR_ENV_VAR]) / name)


def _supports_fragment_splitting(config: dict) -> bool:
    """Check that a tokenizer splits only on the byte-level regex and has a token for every byte."""
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    affix_options = "continuing_subword_prefix", "end_of_word_suffix"

    def is_split_safe(token: dict) -> bool:
        has_safe_chars = all("/" <= char <= "~" for char in token["content"])
        return has_safe_chars and not (
            token["lstrip"] or token["rstrip"] or token["single_word"]
        )

    return (
        config["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and model.get("type") == "BPE"
        and not any(model.get(option) for option in ("dropout", *affix_options))
        and all(chr(code) in model["vocab"] for code in _BYTE_LEVEL_ALPHABET)
        and all(map(is_split_safe, config["added_tokens"]))
    )


def _find_safe_split_points(data: np.ndarray) -> np.ndarray:
    """Return a mask of the byte offsets at which the text can be split safely.

    These are spaces and line feeds after a visible character, punctuation after a letter, and
    letters after a single line feed. Non-ASCII whitespace starts with byte C2, E1, E2 or E3, so
    characters with those lead bytes are conservatively treated as not visible. The mask has one
    extra element for the end offset.
    """
    split_mask = np.zeros(len(data) + 1, bool)
    current = data[3:]
    is_letter = (data | 0x20) - ord("a") < 26
    after_visible = (data[2:-1] > 0x20) & (data[1:-2] != 0xC2) & (data[:-3] - 0xE1 > 2)
    line_feeds = (current == ord("\n")) & after_visible
    punctuation = (current - ord("!") <= ord(".") - ord("!")) & is_letter[2:-1]
    split_mask[3:-1] = (current == ord(" ")) & after_visible | line_feeds | punctuation
    split_mask[4:-1] |= line_feeds[:-1] & is_letter[4:]
    return split_mask


class _FragmentEncoder:
    """A byte-level tokenizer with a fixed-size, direct-mapped fragment cache.

    Each slot stores a fragment's bytes, inverted so that zero padding never matches valid UTF-8,
    followed by the offset and count of its token ids in a pool. The cache is reset when the pool
    is full.
    """

    def __init__(self, tokenizer: Tokenizer):
        self._tokenizer = tokenizer
        self._merger = Tokenizer(tokenizer.model)
        vocabulary = tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int32)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        self._forget(0)

    def _forget(self, min_capacity: int) -> None:
        self._slots = np.zeros((1 << _SLOT_BITS, _KEY_BYTES // 8 + 1), np.uint64)
        self._pool, self._used = np.empty(max(_POOLED_IDS, min_capacity), "<u4"), 0

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, offsets = get_binary_buffers(texts)
        if self._used + len(data) > len(self._pool):
            self._forget(len(data))
        split_mask = _find_safe_split_points(data)
        split_mask[offsets] = True
        boundaries = np.flatnonzero(split_mask)
        pool_offsets, counts = self._look_up(data, boundaries[:-1], np.diff(boundaries))
        lengths = np.diff(counts_to_offsets(counts)[boundaries.searchsorted(offsets)])
        return self._pool[concat_ranges(pool_offsets, counts)], lengths

    def _look_up(
        self, data: np.ndarray, starts: np.ndarray, sizes: np.ndarray
    ) -> Spans:
        """Return each fragment's pool offset and token count, encoding and adding cache misses."""
        inverted = np.append(~data, np.zeros(_KEY_BYTES, np.uint8))
        windows = np.ndarray(len(data), f"V{_KEY_BYTES}", inverted, strides=(1,))
        keys = _KEY_MASKS.take(sizes, axis=0, mode="clip")
        keys &= windows[starts].view(np.uint64).reshape(keys.shape)
        hashes = reduce(
            lambda acc, part: (acc ^ acc >> 29) * GOLDEN_RATIO_64 + part, keys.T
        )
        slots = ((hashes ^ hashes >> 29) * GOLDEN_RATIO_64 >> 64 - _SLOT_BITS).view(
            np.int64
        )
        *cached_keys, entries = self._slots.take(slots, axis=0).T
        mismatches = (key != cached_key for key, cached_key in zip(keys.T, cached_keys))
        misses = np.flatnonzero(reduce(np.logical_or, mismatches, sizes > _KEY_BYTES))

        unique_fragments, inverse = distinct_values(
            to_binary_array(data, sizes).take(misses)
        )
        ids, counts = self._encode_each(unique_fragments.cast(pa.large_string()))
        pool_offsets = self._used + counts_to_offsets(counts)
        self._pool[self._used : pool_offsets[-1]], self._used = ids, pool_offsets[-1]
        entries[misses] = (pool_offsets[:-1] << 32 | counts)[inverse]
        cacheable = misses[sizes[misses] <= _KEY_BYTES]
        cacheable = cacheable[np.unique(slots[cacheable], return_index=True)[1]]
        self._slots[slots[cacheable]] = np.column_stack(
            [keys[cacheable], entries[cacheable]]
        )
        return (entries >> 32).view(np.int64), (entries & 0xFFFFFFFF).view(np.int64)

    def _encode_each(self, fragments: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all fragments and the token count of each.

        Plain words go directly to the BPE model, which skips most of the library's overhead.
        """
        is_plain = numbers(pc.match_substring_regex(fragments, _PLAIN_WORD_PATTERN))
        data, offsets = get_binary_buffers(fragments.filter(is_plain))
        code_points = np.insert(_BYTE_LEVEL_ALPHABET[data], offsets[1:], ord(" "))
        inputs = (
            (self._merger, code_points.tobytes().decode("utf-16-le").split()),
            (self._tokenizer, numbers(fragments.filter(~is_plain)).tolist()),
        )
        encodings = (
            tokenizer.encode_batch_fast(
                [words[i : i + _ENCODE_BATCH_SIZE]],
                is_pretokenized=True,
                add_special_tokens=False,
            )
            for tokenizer, words in inputs
            for i in range(0, len(words), _ENCODE_BATCH_SIZE)
        )
        ids = np.fromiter(
            chain.from_iterable(batch[0].ids for batch in encodings), "<u4"
        )

        # Tokens cover every input byte, so their lengths determine where each fragment's ids start.
        order = np.argsort(~is_plain, kind="stable")
        boundaries = counts_to_offsets(numbers(pc.binary_length(fragments))[order])
        starts = counts_to_offsets(self._token_bytes[ids]).searchsorted(boundaries)
        inverse = np.argsort(order)
        counts = np.diff(starts)[inverse]
        return ids[concat_ranges(starts[inverse], counts)], counts


class _WholeTextEncoder:
    def __init__(self, tokenizer: Tokenizer):
        self._tokenizer = tokenizer

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        id_lists = [
            self._tokenizer.encode(str(text), add_special_tokens=False).ids
            for text in texts
        ]
        return np.fromiter(chain(*id_lists), "<u4"), np.fromiter(
            map(len, id_lists), np.int64
        )


@dataclass(frozen=True)
class Encoder:
    """A serializable tokenizer for Spark tasks that appends ``end_id`` to every text."""

    shared: Broadcast
    end_id: int
    cuts_texts: bool

    @classmethod
    def from_file(cls, spark: SparkSession, path: str, end_id: int) -> Encoder:
        """Read ``path`` on the driver and broadcast it with truncation and padding disabled."""
        config = json.loads(Path(path).read_bytes()) | {
            "truncation": None,
            "padding": None,
        }
        broadcast = spark.sparkContext.broadcast({"definition": json.dumps(config)})
        return cls(broadcast, end_id, _supports_fragment_splitting(config))

    def encode(self, batches: Iterable[pa.RecordBatch]) -> Iterator[EncodedBatch]:
        """Yield the ``doc_id`` values, concatenated token ids and token counts of each chunk."""
        for chunk in chunk_batches(batches, _SPLIT_BATCH_SIZE):
            ids, lengths = self._loaded().encode(chunk["text"])
            yield chunk["doc_id"], np.insert(
                ids, np.cumsum(lengths), self.end_id
            ), lengths + 1

    def _loaded(self) -> _FragmentEncoder | _WholeTextEncoder:
        """Return the encoder, cached in the worker's copy of the broadcast for reuse across tasks."""
        worker_state = self.shared.value
        if "encoder" not in worker_state:
            encoder_cls = _FragmentEncoder if self.cuts_texts else _WholeTextEncoder
            worker_state["encoder"] = encoder_cls(
                Tokenizer.from_str(worker_state["definition"])
            )
        return worker_state["encoder"]
