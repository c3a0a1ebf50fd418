"""Detect toxic passages using maximal scoring segments and extreme-value statistics.

A token's score is its log-odds of appearing in toxic versus clean documents, under Dirichlet
priors. Neutral tokens score slightly below zero, so a linear scan finds passages with a high
density of toxic tokens regardless of document length.

A clean text of ``n`` tokens is expected to have about ``K * n * exp(-decay * s)`` segments scoring
at least ``s`` by chance, and its top score follows a Gumbel distribution (Karlin and Altschul,
1990). This expected count is a passage's E-value. Passages unlikely to occur by chance contribute
to a document's evidence score, which a logistic function maps to a probability.

A *token* is a lowercased run of letters and digits, and its *stems* are fixed-length prefixes.
Stems are counted like tokens, and a token takes the maximum of its own log-odds and those of its
stems, so rare or unseen inflections share evidence with related words. Scores depend only on the
text.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotemart.llm.arrays import (
    to_binary_array,
    to_list_array,
    distinct_values,
    find_equal_runs,
    numbers,
    counts_to_offsets,
    counts_to_run_ids,
    whole,
)
from quotemart.llm.learning import MAX_LABELS, fit_logistic, sample_labels, sigmoid
from quotemart.llm.scratch import materialize_to_scratch
from quotemart.llm.segments import find_maximal_segments
from quotemart.llm.texts import (
    CHUNK_BYTES,
    TextBatch,
    chunk_batches,
    mask_to_spans,
    select_valid_utf8_texts,
)
from quotemart.storage.scratch import materialize

MAX_LEXICON_SIZE = 100_000
SIGNIFICANCE = 0.05
# Shorter stems match unrelated words and cause false positives when labels are scarce.
STEM_LENGTHS = (6,)

# Dirichlet pseudo-count per token, split between classes in proportion to their size; prior
# probability that a token is more common in toxic text; and minimum log-odds to enter the lexicon.
_PSEUDO_COUNT = 1.0
_MARKED_SHARE = 0.002
_LEAST_LOG_ODDS = 0.5

# Score table columns: leave-one-out scores for clean and toxic examples, then scores for unseen text.
_CLEAN, _TOXIC, _UNSEEN = range(3)

_SEGMENT_TYPE = pa.struct(
    {"start": pa.int64(), "end": pa.int64(), "log_odds": pa.float64()}
)


class Lexicon(NamedTuple):
    """Score table with a row per token or stem in ``forms`` and a final out-of-vocabulary row."""

    forms: pa.Array
    scores: np.ndarray
    stem_letters: Sequence[int]

    def look_up(self, tokens: pa.Array) -> np.ndarray:
        """Return a row of scores per token, taking the maximum over the token and its stems."""
        form_indices = (
            pc.index_in(form, self.forms)
            for form in _iter_token_forms(tokens, self.stem_letters)
        )
        return np.max(
            [self.scores[numbers(indices.fill_null(-1))] for indices in form_indices],
            axis=0,
        )


class ExponentialTail(NamedTuple):
    """Null model: clean text has ``exp(log_rate - decay * s)`` segments per token scoring >= ``s``."""

    log_rate: float
    decay: float

    def surprise(self, segment: Column) -> Column:
        """Return the negative log of a segment's E-value."""
        return self.decay * segment["log_odds"] - self.log_rate - F.log("n_tokens")

    def evidence(self) -> Column:
        def add_segment(acc: Column, segment: Column) -> Column:
            return acc + F.greatest(self.surprise(segment), F.lit(0.0))

        return F.log1p(F.aggregate("segments", F.lit(0.0), add_segment))


class ToxicityModel(NamedTuple):
    lexicon: Lexicon
    tail: ExponentialTail
    intercept: float
    slope: float


class _Tokens:
    """A tokenized batch. U+0080 to U+00BF and U+2000 to U+2FFF are treated as punctuation."""

    def __init__(self, chunk: pa.RecordBatch):
        self.texts = TextBatch(pc.utf8_lower(chunk["text"]))
        data = self.texts.data
        token_mask = (data - ord("a") < 26) | (data - ord("0") < 10) | (data >= 0x80)
        for lead_byte, size in ((0xC2, 2), (0xE2, 3)):
            token_mask[np.flatnonzero(data == lead_byte)[:, None] + np.arange(size)] = (
                False
            )
        self.starts, self.ends = mask_to_spans(token_mask)
        self.counts = self.texts.count_per_text(self.starts)
        self.owners = counts_to_run_ids(self.counts)
        tokens = to_binary_array(data[token_mask], self.ends - self.starts)
        self.distinct, self.places = distinct_values(tokens)

    def characters_before(self, byte_offsets: np.ndarray) -> np.ndarray:
        """Convert batch byte offsets to code point offsets from the start of each text."""
        continuation_offsets = np.flatnonzero(self.texts.data & 0xC0 == 0x80)
        text_starts = self.texts.starts[self.texts.text_at(byte_offsets)]
        extra_bytes = continuation_offsets.searchsorted(
            byte_offsets
        ) - continuation_offsets.searchsorted(text_starts)
        return byte_offsets - text_starts - extra_bytes


def _iter_token_forms(
    tokens: pa.Array, stem_letters: Sequence[int]
) -> Iterator[pa.Array]:
    """Yield the tokens, then their stems of each length.

    A stem ends in a hyphen, or is empty if the token is no longer than the stem length.
    """
    words = tokens.cast(pa.large_string())
    yield words
    for stem_length in stem_letters:
        stems = pc.utf8_replace_slice(
            words, stem_length, words.nbytes + stem_length, "-"
        )
        yield pc.if_else(pc.greater(pc.utf8_length(words), stem_length), stems, "")


def _count_forms(examples: DataFrame, stem_letters: Sequence[int]) -> DataFrame:
    """Count the clean and toxic documents that contain each form (document frequency)."""

    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunk_batches(batches, 4 * CHUNK_BYTES):
            tokens = _Tokens(chunk)
            for forms, inverse in map(
                distinct_values, _iter_token_forms(tokens.distinct, stem_letters)
            ):
                pairs = np.sort(
                    inverse[tokens.places].astype(np.int64) * len(chunk) + tokens.owners
                )
                form_indices, doc_indices = np.divmod(
                    pairs[find_equal_runs(pairs)[0]], len(chunk)
                )
                bins = 2 * form_indices + numbers(chunk["label"])[doc_indices]
                clean, toxic = (
                    np.bincount(bins, minlength=2 * len(forms)).reshape(-1, 2).T
                )
                columns = {
                    "form": forms.cast(pa.string()),
                    "clean": clean,
                    "toxic": toxic,
                }
                yield pa.record_batch(columns)

    counts = examples.mapInArrow(
        count_partition, "form string, clean long, toxic long"
    ).filter("form != ''")
    return counts.groupBy("form").agg(
        F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")
    )


def _shrunk_log_odds(toxic: Column, clean: Column, toxic_share: float) -> Column:
    """Return a token's log-odds, shrunk by the posterior probability of a real association.

    The posterior uses the likelihood ratio of the observed to the expected class split, with a BIC
    (Schwarz) penalty for the single free parameter.
    """
    total = F.greatest(toxic + clean, F.lit(1))

    def log_likelihood_ratio(count: Column, share: float) -> Column:
        return F.when(count > 0, count * F.log(count / (total * share))).otherwise(0.0)

    log_bayes_factor = (
        log_likelihood_ratio(toxic, toxic_share)
        + log_likelihood_ratio(clean, 1 - toxic_share)
        - F.log(total) / 2
    )
    posterior = sigmoid(log_bayes_factor + math.log(_MARKED_SHARE))
    odds = (toxic / toxic_share + _PSEUDO_COUNT) / (
        clean / (1 - toxic_share) + _PSEUDO_COUNT
    )
    return F.log(posterior * odds + (1 - posterior))


def _learn_lexicon(
    examples: DataFrame, max_lexicon_size: int, stem_letters: Sequence[int]
) -> Lexicon:
    """Build a lexicon of the forms with the highest log-odds, with per-class leave-one-out scores."""
    toxic, clean = F.col("toxic"), F.col("clean")
    counts = materialize(_count_forms(examples, stem_letters), "form-counts")
    total_clean, total_toxic = counts.agg(F.sum(clean), F.sum(toxic)).first()
    if not total_clean or not total_toxic:
        return Lexicon(pa.array([], pa.large_string()), np.zeros((1, 3)), ())

    toxic_share = total_toxic / (total_clean + total_toxic)
    score_columns = {
        "as_clean": _shrunk_log_odds(
            toxic, F.greatest(clean - 1, F.lit(0)), toxic_share
        ),
        "as_toxic": _shrunk_log_odds(toxic - 1, clean, toxic_share),
        "as_unseen": _shrunk_log_odds(toxic, clean, toxic_share),
    }
    scored = counts.filter(toxic > 0).withColumns(score_columns)
    candidates = scored.filter(F.col("as_clean") >= _LEAST_LOG_ODDS)
    top_forms = (
        candidates.orderBy(F.desc("as_unseen"), "form")
        .limit(max_lexicon_size)
        .toArrow()
    )
    scores = np.column_stack([numbers(top_forms[name]) for name in score_columns])

    above_threshold = scores[:, _UNSEEN] >= _LEAST_LOG_ODDS
    other_toxic = 1 - numbers(top_forms["toxic"])[above_threshold].sum() / (
        total_toxic + 1
    )
    other_clean = 1 - numbers(top_forms["clean"])[above_threshold].sum() / (
        total_clean + 1
    )
    background = min(math.log(other_toxic / other_clean), -1e-3)
    scores = np.vstack(
        [np.where(scores >= _LEAST_LOG_ODDS, scores, background), [background] * 3]
    )
    return Lexicon(
        whole(top_forms["form"]).cast(pa.large_string()), scores, stem_letters
    )


def _scan(docs: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Find the maximal ``segments`` of each text, using the score column selected by ``label``."""

    def scan_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunk_batches(batches, 4 * CHUNK_BYTES):
            tokens = _Tokens(chunk)
            doc_indices, offsets = tokens.owners, counts_to_offsets(tokens.counts)
            score_columns = numbers(chunk["label"])[doc_indices]
            scores = lexicon.look_up(tokens.distinct)[tokens.places, score_columns]
            token_spans = [
                (offsets[row] + first, offsets[row] + last, total)
                for row in np.unique(doc_indices[scores > 0])
                for first, last, total in find_maximal_segments(
                    scores[offsets[row] : offsets[row + 1]]
                )
            ]
            first_tokens, last_tokens, totals = (
                np.array(token_spans, float).reshape(-1, 3).T
            )
            starts = tokens.starts[first_tokens.astype(int)]
            ends = tokens.ends[last_tokens.astype(int)]
            fields = (
                tokens.characters_before(starts),
                tokens.characters_before(ends),
                totals,
            )
            segments = pa.StructArray.from_arrays(fields, fields=list(_SEGMENT_TYPE))
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"],
                    "label": chunk["label"],
                    "n_tokens": tokens.counts,
                    "segments": to_list_array(
                        segments, tokens.texts.count_per_text(starts)
                    ),
                }
            )

    segments_ddl = "segments array<struct<start:long,end:long,log_odds:double>>"
    return docs.mapInArrow(
        scan_partition, f"doc_id long, label int, n_tokens long, {segments_ddl}"
    )


def _fit_tail(clean_docs: DataFrame) -> ExponentialTail:
    """Fit a peaks-over-threshold model to clean-text segment scores by maximum likelihood.

    One pseudo-observation with decay 1, the value for true log-odds, keeps the estimates finite.
    """
    doc_score = F.aggregate(
        "segments.log_odds", F.lit(0.0), lambda acc, score: acc + score
    )
    sums = clean_docs.agg(
        F.sum("n_tokens"), F.sum(F.size("segments")), F.sum(doc_score)
    ).first()
    n_tokens, n_segments, total_score = (value or 0 for value in sums)
    decay = (n_segments + 1) / (total_score - n_segments * _LEAST_LOG_ODDS + 1)
    return ExponentialTail(
        math.log((n_segments + 1) / (n_tokens + 1)) + decay * _LEAST_LOG_ODDS, decay
    )


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_labels: int = MAX_LABELS,
    max_lexicon_size: int = MAX_LEXICON_SIZE,
    stem_letters: Sequence[int] = STEM_LENGTHS,
) -> ToxicityModel:
    """Fit a model on at most ``max_labels`` rows of ``labels`` (``doc_id``, ``toxic`` 0 or 1).

    The lexicon holds at most ``max_lexicon_size`` tokens and stems, with stem lengths given by
    ``stem_letters``. Examples are deduplicated by text and label, and calibration uses
    leave-one-out scores. Unless both classes are present, no token is toxic and all texts get the
    same score, which is low if there are no labels.
    """
    sampled_labels = F.broadcast(sample_labels(labels, "toxic", max_labels))
    examples = (
        select_valid_utf8_texts(docs)
        .join(sampled_labels, "doc_id")
        .groupBy("text", "label")
    )
    examples = materialize_to_scratch(
        examples.agg(F.min("doc_id").alias("doc_id")), "examples"
    )
    lexicon = _learn_lexicon(examples, max_lexicon_size, stem_letters)
    scanned = materialize(_scan(examples, lexicon), "segments")
    tail = _fit_tail(scanned.filter(F.col("label") == _CLEAN))

    evidence_bins = scanned.groupBy(F.round(tail.evidence(), 2)).agg(
        F.sum("label"), F.count("*")
    )
    clean_pseudo_example = (0.0, 0, 1)
    evidence, toxic_counts, totals = np.array(
        [clean_pseudo_example, *sorted(evidence_bins.collect())], float
    ).T
    intercept, (slope,) = fit_logistic(
        evidence[:, None], toxic_counts, totals, penalty=0.1
    )
    return ToxicityModel(lexicon, tail, intercept, max(float(slope), 0.0))


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, significance: float = SIGNIFICANCE
) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, a ``score`` from 0 to 1 and toxic ``passages`` for each row.

    Each passage has ``start`` and ``end`` as zero-based code point offsets, its ``log_odds``, and
    an ``e_value`` of at most ``significance``. Null and empty texts have no passages and get the
    minimum score. Rows are scored independently on their full text, regardless of id, in a single
    pass with no shuffle. Other columns are ignored.
    """
    scanned = _scan(
        select_valid_utf8_texts(docs, F.lit(_UNSEEN).alias("label")), model.lexicon
    )
    scored_segments = F.transform(
        "segments",
        lambda segment: segment.withField(
            "e_value", F.exp(-model.tail.surprise(segment))
        ),
    )
    return scanned.select(
        "doc_id",
        "n_tokens",
        sigmoid(model.intercept + model.slope * model.tail.evidence()).alias("score"),
        F.filter(
            scored_segments, lambda passage: passage["e_value"] <= significance
        ).alias("passages"),
    )
