"""Mix sources to target weights by capped water-filling, using only DataFrame operations.

The plan has one row per source. A document's copy count is derived from that row and a seeded hash
of its id. Applying a plan therefore does not shuffle text as long as there are few sources, and
each source, whatever its size, is only aggregated, never sorted or collected.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotemart.llm.texts import WORD_PATTERN, column
from quotemart.operators.merge import prepare_skew_join_lookup, null_safe_join
from quotemart.operators.ordering import with_position
from quotemart.storage.scratch import materialize

MAX_EPOCHS = 3
SEED = 0

# Right shifts that bucket the ``draw`` hash: 256 buckets per source, 256 in each, then full hashes.
_BUCKET_SHIFTS = (56, 48, 0)

WeightFn = Callable[[DataFrame], DataFrame]


def cycling_weights(cycle: Sequence[float]) -> WeightFn:
    """Assign weights from ``cycle`` round-robin to sources in code point order, nulls last."""

    def assign_weights(sources: DataFrame) -> DataFrame:
        cycle_index = ((F.col("position") - 1) % len(cycle)).cast("int")
        weight = F.get(F.lit([float(weight) for weight in cycle]), cycle_index).alias(
            "weight"
        )
        return with_position(sources, [F.asc_nulls_last("source")]).select(
            *sources.columns, weight
        )

    return assign_weights


def listed_weights(weights: DataFrame) -> WeightFn:
    """Look up source weights in ``weights`` (``source``, ``weight``); unlisted ones count as 0."""
    totals = weights.groupBy("source").agg(
        F.sum(F.col("weight").cast("double")).alias("weight")
    )
    return lambda sources: null_safe_join(sources, totals, ["source"], "left")


def allocate_targets(sources: DataFrame, share: float, max_epochs: float) -> DataFrame:
    """Add each source's ``target``, computed from its ``source_size`` and ``weight``.

    A budget of ``share`` times the total size is split in proportion to the weights. Sources that
    would repeat more than ``max_epochs`` times are clamped and their excess is redistributed,
    iterating until none exceeds the cap. A null or non-positive weight gets a target of 0.
    """
    weight = F.greatest(F.nanvl("weight", F.lit(0.0)), F.lit(0.0))
    size = F.col("source_size")
    level = 0.0
    prev_clamped_count = -1
    while True:
        is_clamped = weight * level > size * max_epochs
        total_size, clamped_size, unclamped_weight, clamped_count = sources.agg(
            F.sum(size),
            F.sum(F.when(is_clamped, size).otherwise(0)),
            F.sum(F.when(~is_clamped, weight)),
            F.count_if(is_clamped),
        ).first()
        if clamped_count == prev_clamped_count or not unclamped_weight:
            return sources.withColumn(
                "target", F.least(weight * level, size * float(max_epochs))
            )
        level = max(
            level, (share * total_size - max_epochs * clamped_size) / unclamped_weight
        )
        prev_clamped_count = clamped_count


def _find_cutoff_bucket(buckets: DataFrame) -> DataFrame:
    """Return each source's first bucket to overflow the ``wanted`` quota, and the quota left."""
    preceding_size = F.sum("size").over(
        Window.partitionBy("source").orderBy("draw")
    ) - F.col("size")
    remaining = buckets.withColumn("wanted", F.col("wanted") - preceding_size)
    cutoff_buckets = remaining.filter("wanted >= 0 AND wanted < size")
    return cutoff_buckets.select("source", F.col("draw").alias("cutoff"), "wanted")


def _sample_partial_epochs(sizes: DataFrame, quotas: DataFrame) -> DataFrame:
    """Sample documents from each source to approximately fill its ``wanted`` word quota.

    The sample is every document whose ``draw`` hash is below ``cutoff``, plus one ``filler`` that
    best closes the remaining gap. The cutoff is refined one bucket level at a time, so only bucket
    totals need sorting.
    """

    def aggregate_buckets(shift: int) -> DataFrame:
        leading_bits = F.shiftright("draw", shift).alias("draw")
        return sizes.groupBy("source", leading_bits).agg(F.sum("size").alias("size"))

    cutoffs = _find_cutoff_bucket(
        null_safe_join(aggregate_buckets(_BUCKET_SHIFTS[0]), quotas, ["source"])
    )
    for coarse_shift, fine_shift in pairwise(_BUCKET_SHIFTS):
        sub_buckets = aggregate_buckets(fine_shift).withColumn(
            "cutoff", F.shiftright("draw", coarse_shift - fine_shift)
        )
        cutoffs = _find_cutoff_bucket(
            null_safe_join(sub_buckets, cutoffs, ["source", "cutoff"])
        )

    abs_error = F.abs(F.col("size") - F.col("wanted"))
    is_filler_candidate = (F.col("draw") >= F.col("cutoff")) & (
        abs_error < F.col("wanted")
    )
    return (
        null_safe_join(
            aggregate_buckets(0), prepare_skew_join_lookup(cutoffs), ["source"]
        )
        .groupBy("source", "cutoff")
        .agg(
            F.min(F.when(is_filler_candidate, F.struct(abs_error, "draw")))[
                "draw"
            ].alias("filler")
        )
    )


class DataMixture:
    """A mixture of ``docs`` in which each ``source`` contributes words in proportion to its weight.

    Document size is measured in words. Each source is repeated for as many full epochs as fit its
    target (see :func:`allocate_targets`), and a seeded sample of whole documents fills the rest.
    The result is within half a document of the target, and usually within a few words. It is
    deterministic for the same rows and ``seed``, regardless of partitioning.

    A null text has size 0, and a null source is treated like any other source. Rows with the same
    source and id, including a null id, are sampled together. Other columns do not affect sampling.
    ``plan`` has one row per source.
    """

    def __init__(
        self,
        docs: DataFrame,
        weight_fn: WeightFn,
        share: float = 1.0,
        max_epochs: int = MAX_EPOCHS,
        seed: int = SEED,
    ):
        if share < 0 or max_epochs <= 0:
            raise ValueError(
                "share must not be negative, and max_epochs must be positive"
            )
        self._docs, self._seed = docs, seed
        word_count = F.regexp_count(F.col("text").cast("string"), F.lit(WORD_PATTERN))
        size = F.coalesce(word_count, F.lit(0)).cast("long").alias("size")
        self._sizes = materialize(self._drawn("doc_id", size), "sizes")

        sources = self._sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
        targets = allocate_targets(
            materialize(weight_fn(sources), "sources"), share, max_epochs
        )
        epochs = F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0))
        targets = targets.withColumn("epochs", epochs)
        quotas = targets.selectExpr("source", "target - epochs * source_size AS wanted")
        partial_epochs = _sample_partial_epochs(
            self._sizes, quotas.filter("wanted > 0")
        )
        self.plan = materialize(
            null_safe_join(targets, partial_epochs, ["source"], "left"), "mix"
        )

    def _drawn(self, *columns: Column | str) -> DataFrame:
        sample_hash = F.xxhash64(F.lit(self._seed), F.col("doc_id").cast("long")).alias(
            "draw"
        )
        return self._docs.select(
            F.col("source").cast("string").alias("source"), sample_hash, *columns
        )

    def _with_copies(self, hashed_docs: DataFrame) -> DataFrame:
        is_sampled = (F.col("draw") < F.col("cutoff")) | (
            F.col("draw") == F.col("filler")
        )
        copies = (F.col("epochs") + F.when(is_sampled, 1).otherwise(0)).cast("int")
        return null_safe_join(hashed_docs, self.plan, ["source"]).withColumn(
            "copies", copies
        )

    def allotments(self) -> DataFrame:
        """Return the allocation for each input row.

        Columns: ``doc_id``, ``size``, ``source_size``, ``target``, ``taken`` and ``copies``.
        """
        output_words = (F.col("size") * F.col("copies")).alias("taken")
        rows = self._with_copies(self._sizes)
        return rows.select(
            "doc_id", "size", "source_size", "target", output_words, "copies"
        )

    def documents(self) -> DataFrame:
        """Return the mixed corpus, with each input row emitted unchanged once per copy."""
        rows = self._drawn(F.struct(*map(column, self._docs.columns)).alias("row"))
        explode_copies = F.explode(F.array_repeat(F.lit(0), "copies"))
        return self._with_copies(rows).select("row", explode_copies).select("row.*")
