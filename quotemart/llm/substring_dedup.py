"""Exact deduplication of long repeated substrings using a partitioned suffix array.

A *window* is the ``length``-byte substring at a given position. Its *minimizer*, or anchor, is its
q-gram with the lowest hash, so equal windows share a minimizer and map to the same q-gram bucket
regardless of position. Adjacent windows usually share a minimizer and are shuffled together as a
*snippet*.

1. Count the snippets in each q-gram bucket across the corpus. Skip buckets with a single snippet.
2. Deduplicate the remaining snippets within each shard and shuffle them to their buckets. To
   mitigate skew, hot buckets are repartitioned by the hash of each full window.
3. Each task sorts the suffixes of its snippets by bucket-pointer refinement. Equal windows become
   adjacent, and all occurrences outside the earliest document are reported to their shards.
4. Each shard removes the reported bytes.

Hashes are only used for partitioning. Windows are always compared by their bytes.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quotemart.llm.arrays import (
    GOLDEN_RATIO_64,
    to_binary_array,
    to_list_array,
    get_binary_buffers,
    distinct_values,
    find_equal_runs,
    first_occurrence_indices,
    flatten_lists,
    list_sizes,
    numbers,
    sliding_uint64,
    counts_to_offsets,
    counts_to_run_ids,
    slice_by_budget,
    concat_ranges,
    mix64,
)
from quotemart.llm.shards import (
    SHARD_BYTES,
    ShardedCorpus,
    assign_buckets,
    unpack_global_counts,
)
from quotemart.llm.suffix_sort import (
    GRAM_BYTES,
    find_equal_prefix_runs,
    gram_offsets,
    build_suffix_array,
)
from quotemart.llm.texts import (
    WORD_PATTERN,
    Spans,
    TextBatch,
    column,
    select_id_and_text,
    select_valid_utf8_texts,
)

MIN_REPEAT_BYTES = 50
HOT_KEY_SNIPPETS = 20_000

_ANCHOR_BYTES = 24
_HASH_BATCH_SIZE = 1 << 15
_SORT_BATCH_SIZE = 1 << 17
_MAX_DOC_ID = np.iinfo(np.int64).max

_SNIPPET_BATCH_SCHEMA = """bucket int, sender int, bytes long, packed binary, sizes array<int>,
    doc_ids array<long>, lots array<byte>, numbers array<int>"""
_REPEATS_SCHEMA = "shard int, numbers array<int>, lows array<int>, highs array<int>"
_RESULT_SCHEMA = (
    "doc_id long, n_bytes long, spans array<struct<start:long,end:long>>, kept binary"
)


class _Snippets(NamedTuple):
    """Runs of consecutive windows: their start offsets, window counts and partition keys."""

    starts: np.ndarray
    windows: np.ndarray
    keys: np.ndarray

    def take(self, indices: np.ndarray) -> _Snippets:
        return self._make(values[indices] for values in self)

    def split(self, max_windows: np.ndarray) -> tuple[_Snippets, np.ndarray]:
        """Return parts of at most ``max_windows`` windows and each part's parent snippet index."""
        counts = -(-self.windows // max_windows)
        parents = counts_to_run_ids(counts)
        offsets = concat_ranges(0, counts) * max_windows[parents]
        starts, windows, keys = self.take(parents)
        parts = (
            starts + offsets,
            np.minimum(windows - offsets, max_windows[parents]),
            keys,
        )
        return self._make(parts), parents


def _compute_minimizer_hashes(
    uint64s: np.ndarray, gram_bytes: int, grams_per_window: int
) -> np.ndarray:
    """Return each window's minimizer hash, using a sliding minimum that doubles in width."""
    uint64s, count = mix64(uint64s.copy()), len(uint64s) - gram_bytes + GRAM_BYTES
    min_hashes = np.zeros(count, np.uint64)
    for offset in gram_offsets(gram_bytes):
        min_hashes *= GOLDEN_RATIO_64
        min_hashes += uint64s[offset : offset + count]
    width = 1
    while step := min(width, grams_per_window - width):
        min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
        width = width + step
    return min_hashes


def _build_anchored_snippets(texts: TextBatch, length: int) -> _Snippets:
    """Build snippets keyed by minimizer that cover every window exactly once, in order."""
    gram_bytes = max(GRAM_BYTES, min(_ANCHOR_BYTES, length // 2))
    uint64s = sliding_uint64(texts.data)
    n_positions = len(texts.data) - length
    max_windows = length - gram_bytes + 1
    is_start = np.zeros(len(texts.data), bool)
    is_start[texts.starts] = is_start[::_HASH_BATCH_SIZE] = True
    minimizers = [np.zeros(0, np.uint64)]
    for start in range(0, n_positions, _HASH_BATCH_SIZE):
        end = min(start + _HASH_BATCH_SIZE, n_positions)
        min_hashes = _compute_minimizer_hashes(
            uint64s[start : end + length - GRAM_BYTES], gram_bytes, max_windows
        )
        is_start[start + 1 : end] |= min_hashes[1:] != min_hashes[:-1]
        minimizers.append(min_hashes[is_start[start:end]])
    starts = np.flatnonzero(is_start[: max(n_positions, 0)])
    remaining_windows = texts.ends[texts.text_at(starts)] - length + 1 - starts
    windows = np.clip(remaining_windows, 0, np.diff(starts, append=n_positions))
    snippets = _Snippets(starts, windows, mix64(np.concatenate(minimizers)))
    return snippets.split(np.full(len(starts), max_windows))[0]


def _extract_snippet_bytes(
    data: np.ndarray, starts: np.ndarray, sizes: np.ndarray
) -> pa.Array:
    width = int(sizes.max(initial=1))
    rows = sliding_window_view(np.append(data, np.zeros(width, np.uint8)), width)[
        starts
    ]
    return to_binary_array(rows[np.arange(width) < sizes[:, None]], sizes)


class _DedupedSnippets:
    """A shard's snippets, deduplicated by content to their first occurrences."""

    def __init__(
        self, texts: TextBatch, doc_ids: np.ndarray, snippets: _Snippets, length: int
    ):
        self._sizes = snippets.windows + length - 1
        contents = _extract_snippet_bytes(texts.data, snippets.starts, self._sizes)
        self.contents, self._labels = distinct_values(contents)
        first_indices = first_occurrence_indices(self._labels)
        snippet_doc_ids = doc_ids[texts.text_at(snippets.starts)]
        self.firsts = snippets.take(first_indices)
        self.doc_ids = snippet_doc_ids[first_indices]
        self._later = snippet_doc_ids > self.doc_ids[self._labels]

    def spread(self, span_starts: np.ndarray, span_ends: np.ndarray) -> Spans:
        """Propagate removal spans to duplicates; those in later documents are removed in full."""
        return (
            np.where(self._later, 0, span_starts[self._labels]),
            np.where(self._later, self._sizes, span_ends[self._labels]),
        )


class _CandidateSnippets:
    """A shard's snippets that share their q-gram bucket with at least one other snippet."""

    def __init__(self, shard: pa.Table, responses: pa.Table, length: int, crowded: int):
        self.texts = texts = TextBatch(shard["text"])
        doc_ids = numbers(shard["doc_id"].fill_null(_MAX_DOC_ID))
        snippets = _build_anchored_snippets(texts, length)
        minimizers, labels = np.unique(snippets.keys, return_inverse=True)
        global_counts = unpack_global_counts(responses, len(minimizers))
        self._snippets = snippets.take(global_counts[labels] > 1)
        self._whole = _DedupedSnippets(texts, doc_ids, self._snippets, length)

        distinct = self._whole.firsts
        is_hot = np.isin(distinct.keys, minimizers[global_counts > crowded])
        parts, self._parents = distinct.split(np.where(is_hot, 1, distinct.windows))
        self._shifts = parts.starts - distinct.starts[self._parents]
        hot_parts = np.flatnonzero(is_hot[self._parents])
        uint64s = sliding_uint64(texts.data)
        for offset in gram_offsets(length):
            next_bytes = uint64s[parts.starts[hot_parts] + offset]
            parts.keys[hot_parts] = mix64(parts.keys[hot_parts] ^ next_bytes)
        self._sent = _DedupedSnippets(texts, doc_ids, parts, length)

    def parcels(self, shard_id: int, n_buckets: int) -> pa.Table:
        """Pack snippets into one row per bucket; ``lots`` are independently sortable sub-buckets."""
        order = np.argsort(self._sent.firsts.keys)
        keys = self._sent.firsts.keys[order]
        bucket_ids = assign_buckets(keys, n_buckets)
        run_starts, counts = find_equal_runs(bucket_ids)
        data, offsets = get_binary_buffers(self._sent.contents.take(order))
        starts = offsets[run_starts]
        ends = offsets[run_starts + counts]
        codec = pa.Codec("zstd")
        compressed = [
            codec.compress(data[start:end], asbytes=True)
            for start, end in zip(starts, ends)
        ]
        return pa.table(
            {
                "bucket": bucket_ids[run_starts],
                "sender": np.full(len(run_starts), shard_id, np.int32),
                "bytes": ends - starts,
                "packed": pa.array(compressed, pa.binary()),
                "sizes": to_list_array(np.diff(offsets).astype(np.int32), counts),
                "doc_ids": to_list_array(self._sent.doc_ids[order], counts),
                "lots": to_list_array(keys.astype(np.int8), counts),
                "numbers": to_list_array(order.astype(np.int32), counts),
            }
        )

    def repeated_spans(self, responses: pa.Table) -> Spans:
        """Return the byte spans to remove, sorted by start offset. Spans may overlap."""
        starts, ends = np.zeros((2, len(self._sent.doc_ids)), np.int64)
        reported = flatten_lists(responses["numbers"])
        starts[reported], ends[reported] = flatten_lists(
            responses["lows"]
        ), flatten_lists(responses["highs"])
        part_starts, part_ends = self._sent.spread(starts, ends)

        matched = np.flatnonzero(part_ends)
        run_starts, counts = find_equal_runs(self._parents[matched])
        first = matched[run_starts]
        last = matched[run_starts + counts - 1]
        starts, ends = np.zeros((2, len(self._whole.doc_ids)), np.int64)
        starts[self._parents[first]] = part_starts[first] + self._shifts[first]
        ends[self._parents[last]] = part_ends[last] + self._shifts[last]
        starts, ends = self._whole.spread(starts, ends)
        return (self._snippets.starts + starts)[ends > 0], (
            self._snippets.starts + ends
        )[ends > 0]


def _find_duplicate_spans(
    contents: pa.Array, doc_ids: np.ndarray, length: int
) -> Spans:
    """For each snippet, return the span covered by windows that occur in an earlier document.

    A snippet has fewer than ``length`` windows, so they all overlap and form a single span.
    """
    distinct, labels = distinct_values(contents)
    min_doc_ids = np.full(len(distinct), _MAX_DOC_ID)
    np.minimum.at(min_doc_ids, labels, doc_ids)
    data, offsets = get_binary_buffers(distinct)
    sizes = np.diff(offsets)
    is_window = np.zeros(len(data), bool)
    is_window[concat_ranges(offsets[:-1], sizes - length + 1)] = True

    suffixes = build_suffix_array(data, length)
    suffixes = suffixes[is_window[suffixes]]
    runs = find_equal_prefix_runs(data, suffixes, length)
    earliest = np.repeat(min_doc_ids, sizes)
    run_sizes = np.diff(runs, append=len(suffixes))
    earliest[suffixes] = np.repeat(
        np.minimum.reduceat(earliest[suffixes], runs), run_sizes
    )

    windows = sizes[labels] - length + 1
    snippet_ids = counts_to_run_ids(windows)
    positions = concat_ranges(offsets[labels], windows)
    seen_before = earliest[positions] < doc_ids[snippet_ids]
    snippet_ids = snippet_ids[seen_before]
    positions = positions[seen_before]
    first_indices, counts = find_equal_runs(snippet_ids)
    matched = snippet_ids[first_indices]
    starts, ends = np.zeros((2, len(labels)), np.int32)
    starts[matched] = positions[first_indices] - offsets[labels[matched]]
    ends[matched] = (
        positions[first_indices + counts - 1] - offsets[labels[matched]] + length
    )
    return starts, ends


def _find_repeats(snippet_batches: pa.Table, length: int) -> pa.Table:
    """Suffix-sort one bucket in batches of sub-buckets and return the repeats per source shard."""
    codec = pa.Codec("zstd")
    compressed = zip(
        snippet_batches["packed"].to_pylist(), snippet_batches["bytes"].to_pylist()
    )
    data = b"".join(
        codec.decompress(part, size, asbytes=True) for part, size in compressed
    )
    sizes, doc_ids, sub_buckets = (
        flatten_lists(snippet_batches[name]) for name in ("sizes", "doc_ids", "lots")
    )
    contents = to_binary_array(np.frombuffer(data, np.uint8), sizes)

    sub_buckets = sub_buckets.view(np.uint8)
    order = np.argsort(sub_buckets, kind="stable")
    bounds = counts_to_offsets(np.bincount(sub_buckets))
    starts, ends = np.zeros((2, len(sizes)), np.int32)
    for batch in slice_by_budget(
        np.bincount(sub_buckets, sizes).astype(np.int64), _SORT_BATCH_SIZE
    ):
        indices = order[bounds[batch.start] : bounds[batch.stop]]
        starts[indices], ends[indices] = _find_duplicate_spans(
            contents.take(indices), doc_ids[indices], length
        )

    has_repeat = ends > 0
    shard_ids = np.repeat(
        numbers(snippet_batches["sender"]), list_sizes(snippet_batches["sizes"])
    )[has_repeat]
    run_starts, counts = find_equal_runs(shard_ids)
    return pa.table(
        {
            "shard": shard_ids[run_starts],
            "numbers": to_list_array(
                flatten_lists(snippet_batches["numbers"])[has_repeat], counts
            ),
            "lows": to_list_array(starts[has_repeat], counts),
            "highs": to_list_array(ends[has_repeat], counts),
        }
    )


def _snap_to_char_boundaries(
    data: np.ndarray, positions: np.ndarray, step: int
) -> np.ndarray:
    for _ in range(3):
        positions = positions + step * (data[positions] & 0xC0 == 0x80)
    return positions


def _remove_spans(
    texts: TextBatch, starts: np.ndarray, ends: np.ndarray
) -> dict[str, pa.Array]:
    """Merge overlapping or adjacent spans and remove them from the texts."""
    ends = np.maximum.accumulate(ends)
    is_start = np.ones(len(starts), bool)
    is_start[1:] = starts[1:] > ends[:-1]
    starts = starts[is_start]
    ends = ends[np.roll(is_start, -1)]
    is_boundary = np.zeros(len(texts.data), bool)
    is_boundary[starts] = is_boundary[ends] = True
    keep_mask = ~np.logical_xor.accumulate(is_boundary)
    keep_mask[texts.ends] = False
    text_starts = texts.starts[texts.text_at(starts)]
    spans = pa.StructArray.from_arrays(
        [starts - text_starts, ends - text_starts], ["start", "end"]
    )
    return {
        "n_bytes": texts.ends - texts.starts,
        "spans": to_list_array(spans, texts.count_per_text(starts)),
        "kept": to_binary_array(
            texts.data[keep_mask], texts.count_bytes(keep_mask)
        ).cast(pa.binary()),
    }


def find_repeated_substrings(
    docs: DataFrame,
    length: int = MIN_REPEAT_BYTES,
    whole_characters: bool = False,
    carry: Sequence[str] = (),
    shard_bytes: int = SHARD_BYTES,
    crowded: int = HOT_KEY_SNIPPETS,
) -> DataFrame:
    """Find and remove every ``length``-byte substring that also occurs under a lower ``doc_id``.

    Returns one row per input row with ``doc_id``, ``n_bytes``, the maximal removed ``spans`` as
    half-open UTF-8 byte ranges ``[start, end)``, and the ``kept`` bytes. Substrings are matched
    against the original input and never cross document boundaries. With ``whole_characters``, spans
    are expanded to character boundaries so that ``kept`` is valid UTF-8. Columns listed in
    ``carry`` are passed through in the ``carried`` struct; other columns are ignored.

    Null texts are treated as empty and null ids sort last. Repeats within one text, or between rows
    with the same id, do not count as duplicates. ``shard_bytes`` and ``crowded`` (the hot-key
    threshold) only affect partitioning: a task needs memory of some tens of times the size of a
    shard, or of its longest text.
    """
    if length < GRAM_BYTES:
        raise ValueError(f"length must be at least {GRAM_BYTES} bytes")
    carried = [F.struct(*map(column, carry)).alias("carried")] if carry else []
    input_df = (
        select_valid_utf8_texts(docs, *carried)
        if whole_characters
        else select_id_and_text(docs, *carried)
    )
    shards = ShardedCorpus.deal(input_df, shard_bytes)
    n_buckets = shards.count
    passthrough_cols = input_df.columns[2:]

    def count_minimizers(shard: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        return np.unique(
            _build_anchored_snippets(TextBatch(shard["text"]), length).keys,
            return_counts=True,
        )

    def pack_snippets(shard: pa.Table, responses: pa.Table) -> pa.Table:
        candidates = _CandidateSnippets(shard, responses, length, crowded)
        return candidates.parcels(shard["shard"][0].as_py(), n_buckets)

    def find_bucket_repeats(snippet_batches: pa.Table) -> pa.Table:
        return _find_repeats(snippet_batches, length)

    def remove_repeats(shard: pa.Table, responses: pa.Table) -> pa.Table:
        candidates = _CandidateSnippets(shard, responses, length, crowded)
        starts, ends = candidates.repeated_spans(responses)
        if whole_characters:
            starts = _snap_to_char_boundaries(candidates.texts.data, starts, -1)
            ends = _snap_to_char_boundaries(candidates.texts.data, ends, 1)
        result = {"doc_id": shard["doc_id"]} | _remove_spans(
            candidates.texts, starts, ends
        )
        return pa.table(result | {name: shard[name] for name in passthrough_cols})

    counts_df = shards.repeated_keys(count_minimizers)
    repeats_df = (
        shards.revisit(counts_df, pack_snippets, _SNIPPET_BATCH_SCHEMA)
        .groupBy("bucket")
        .applyInArrow(find_bucket_repeats, _REPEATS_SCHEMA)
    )
    responses_df = counts_df.unionByName(repeats_df, allowMissingColumns=True)
    schema = StructType(
        [*StructType.fromDDL(_RESULT_SCHEMA), *input_df.schema.fields[2:]]
    )
    return shards.revisit(responses_df, remove_repeats, schema)


def remove_repeated_substrings(
    docs: DataFrame, length: int = MIN_REPEAT_BYTES
) -> DataFrame:
    """Remove repeated substrings from ``text`` at character boundaries, keeping all columns.

    A document is dropped if the removal leaves it with no words. Documents without repeats are
    returned unchanged, even if their text is empty or null. If there is an ``n_chars`` column, it
    is recomputed for modified texts.
    """
    other_cols = F.struct(
        *(column(name) for name in docs.columns if name != "text")
    ).alias("others")
    input_df = docs.select(
        "doc_id", "text", other_cols, F.col("text").isNotNull().alias("has_text")
    )
    deduped_df = find_repeated_substrings(
        input_df, length, True, carry=["others", "has_text"]
    )
    original = F.col("carried.others")
    is_changed = F.size("spans") > 0
    text = F.when(F.col("carried.has_text"), F.col("kept").cast("string"))
    columns = {name: original[name] for name in docs.columns} | {"text": text}
    if "n_chars" in columns:
        new_n_chars = F.length(text).cast(docs.schema["n_chars"].dataType)
        columns["n_chars"] = F.when(is_changed, new_n_chars).otherwise(
            original["n_chars"]
        )
    filtered_df = deduped_df.filter(~is_changed | text.rlike(WORD_PATTERN))
    return filtered_df.select(*(value.alias(name) for name, value in columns.items()))
