"""Rule-based quality filtering with a statistical guarantee on the false rejection rate.

This follows Angelopoulos et al., "Learn then Test" (2021). One split of the labelled documents is used to
propose a few sets of cutoffs, from lenient to strict. These are tested per stratum on the holdout split, with
an exact binomial bound on the fraction of good documents rejected by all rules combined. The risk is divided
among the strata (Bonferroni correction), and testing within a stratum stops at the first failure (fixed-sequence
testing), so all guarantees hold simultaneously. Rows are processed with built-in Spark functions only.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fitmill.functions.columns import constant_array, quoted
from fitmill.llm.common.expressions import hash_uniform
from fitmill.llm.common.labels import clean_labels
from fitmill.llm.quality.binomial import clopper_pearson_upper_bound
from fitmill.llm.quality.measures import RULES, measure_quality
from fitmill.operators.lookup import join_on_keys
from fitmill.runtime import materialize

# Cutoffs are multiples of 1 / GRID_STEPS. A cutoff of 1 disables its rule.
GRID_STEPS = 50
# One candidate per cost: the number of bad documents a rule must reject to offset one rejected good document.
FALSE_REJECTION_COSTS = (64, 16, 4, 1)
MAX_BROADCAST_STRATA = 100_000
MAX_BROADCAST_LABELS = 2_000_000

_CUTOFFS_TYPE = "struct<" + ", ".join(f"{rule}: double" for rule in RULES) + ">"


@dataclass(frozen=True)
class FalseRejectionBound:
    """A per-stratum limit on the false rejection rate of the cutoffs.

    With probability at least ``1 - risk``, no stratum's rate exceeds ``max_false_rejection``. The guarantee covers
    documents that pass the base rules, and assumes the labelled ones are independent samples of them.
    """

    strata: Sequence[str] = ("lang",)
    max_false_rejection: float = 0.05
    risk: float = 0.05
    holdout_share: float = 0.7

    def __post_init__(self) -> None:
        if not self.strata or not all(
            0 < x < 1 for x in (self.max_false_rejection, self.risk, self.holdout_share)
        ):
            raise ValueError(
                f"{self} needs a stratum column, and shares between 0 and 1"
            )


def certify_cutoffs(
    metrics_df: DataFrame,
    labels: DataFrame,
    guarantee: FalseRejectionBound = FalseRejectionBound(),
) -> DataFrame:
    """Return one row per stratum with certified cutoffs, given ``measure_quality`` output and ``labels.quality``.

    Each row has the stratum columns, ``cutoffs``, the holdout counts ``n_good``, ``n_good_rejected`` and
    ``n_bad_rejected``, and ``false_rejection_bound``. The certified candidate with the fewest holdout errors is
    selected, with ties going to the most lenient. Null is treated as its own stratum. Labels that are null,
    neither 0 nor 1, or conflicting are ignored, and duplicate rows are counted once.
    """
    strata = list(guarantee.strata)
    eligible_df = metrics_df.filter(~F.col("base_failed")).select(
        "doc_id", *strata, "shares"
    )
    labelled_df = materialize(
        eligible_df.join(clean_labels(labels, "quality"), "doc_id").distinct(),
        "labelled",
    )
    is_holdout = hash_uniform("quality-holdout", "doc_id") < guarantee.holdout_share
    candidates = constant_array(
        _propose_cutoffs(labelled_df.filter(~is_holdout)), _CUTOFFS_TYPE
    )

    trials_df = labelled_df.filter(is_holdout).select(
        "*", F.posexplode(candidates).alias("candidate", "cutoffs")
    )
    is_good = F.col("label") == 1
    is_rejected = _exceeds_any_cutoff()
    counts_df = trials_df.groupBy(*strata, "candidate", "cutoffs").agg(
        F.count_if(is_good).alias("n_good"),
        F.count_if(is_good & is_rejected).alias("n_good_rejected"),
        F.count_if(~is_good & is_rejected).alias("n_bad_rejected"),
    )
    n_strata = max(labelled_df.filter(is_holdout).select(*strata).distinct().count(), 1)
    upper_bound = clopper_pearson_upper_bound(
        F.col("n_good_rejected"), F.col("n_good"), guarantee.risk / n_strata
    )
    stratum_window = Window.partitionBy(*strata)
    bounds_df = counts_df.withColumn("false_rejection_bound", upper_bound).withColumn(
        "worst_so_far",
        F.max("false_rejection_bound").over(stratum_window.orderBy("candidate")),
    )
    certified_df = bounds_df.filter(
        F.col("worst_so_far") <= guarantee.max_false_rejection
    )
    ranking_window = stratum_window.orderBy(
        F.col("n_good_rejected") - F.col("n_bad_rejected"), "candidate"
    )
    best_df = certified_df.withColumn(
        "place", F.row_number().over(ranking_window)
    ).filter("place = 1")
    return materialize(best_df.drop("candidate", "worst_so_far", "place"), "cutoffs")


def apply_cutoffs(
    metrics_df: DataFrame,
    cutoffs_df: DataFrame,
    strata: Sequence[str] = FalseRejectionBound.strata,
) -> DataFrame:
    """Add the stratum's ``cutoffs`` and a ``kept`` flag, true if the base rules pass and no ratio exceeds its cutoff.

    Strata with too few labels to certify get null cutoffs, so only the base rules apply to them.
    """
    cutoffs_df = _broadcast_if_small(
        cutoffs_df.select(*strata, "cutoffs"), MAX_BROADCAST_STRATA
    )
    joined_df = join_on_keys(metrics_df.drop("cutoffs"), cutoffs_df, strata, "left")
    return joined_df.withColumn(
        "kept", ~F.col("base_failed") & ~F.coalesce(_exceeds_any_cutoff(), F.lit(False))
    )


def evaluate_quality(
    docs: DataFrame,
    labels: DataFrame,
    guarantee: FalseRejectionBound = FalseRejectionBound(),
) -> DataFrame:
    """Compute quality metrics once per document, then certify and apply cutoffs.

    Returns one row per input row, with ``doc_id``, the stratum columns, and the columns added by ``measure_quality``
    and ``apply_cutoffs``. With no labels, only the base rules apply. Empty input gives an empty result.
    """
    metrics_df = materialize(
        measure_quality(docs.select("doc_id", "text", *guarantee.strata)).drop("text"),
        "measured",
    )
    return apply_cutoffs(
        metrics_df, certify_cutoffs(metrics_df, labels, guarantee), guarantee.strata
    )


def filter_by_quality(
    docs: DataFrame,
    labels: DataFrame,
    guarantee: FalseRejectionBound = FalseRejectionBound(),
) -> DataFrame:
    """Return the rows that ``evaluate_quality`` marks as ``kept``, with their original columns.

    Metrics are computed for the labelled documents first, so that the corpus can then be filtered as it is
    scanned, without being materialized.
    """
    wrapped_df = docs.select(
        "doc_id",
        "text",
        *guarantee.strata,
        F.struct(*map(quoted, docs.columns)).alias("document"),
    )
    labelled_df = wrapped_df.join(
        _broadcast_if_small(labels.select("doc_id"), MAX_BROADCAST_LABELS),
        "doc_id",
        "left_semi",
    )
    cutoffs_df = certify_cutoffs(measure_quality(labelled_df), labels, guarantee)
    return (
        apply_cutoffs(measure_quality(wrapped_df), cutoffs_df, guarantee.strata)
        .filter("kept")
        .select("document.*")
    )


def _broadcast_if_small(df: DataFrame, max_rows: int) -> DataFrame:
    return F.broadcast(df) if df.count() <= max_rows else df


def _exceeds_any_cutoff() -> Column:
    return reduce(
        or_, (F.col("shares")[rule] > F.col("cutoffs")[rule] for rule in RULES)
    )


def _propose_cutoffs(labelled_df: DataFrame) -> list[dict[str, float]]:
    """Return the highest-gain cutoff per rule for each false rejection cost.

    Only a fixed-size histogram is collected to the driver.
    """
    buckets = F.array(*(F.ceil(F.col("shares")[rule] * GRID_STEPS) for rule in RULES))
    histogram = (
        labelled_df.select("label", F.posexplode(buckets))
        .groupBy("pos", "label", "col")
        .count()
        .collect()
    )
    counts = Counter(
        {
            (RULES[rule_index], label, bucket): count
            for rule_index, label, bucket, count in histogram
        }
    )

    def find_best_cutoff(rule: str, cost: int) -> float:
        bucket_gains = [
            counts[rule, 0, bucket] - cost * counts[rule, 1, bucket]
            for bucket in range(GRID_STEPS + 1)
        ]
        cutoff_gains = [
            sum(bucket_gains[bucket + 1 :]) for bucket in range(GRID_STEPS + 1)
        ]
        best_buckets = [
            bucket
            for bucket, gain in enumerate(cutoff_gains)
            if gain == max(cutoff_gains)
        ]
        # Break ties with the middle cutoff, which has the widest margin from both good and bad documents.
        return (
            best_buckets[len(best_buckets) // 2] / GRID_STEPS
            if max(cutoff_gains) > 0
            else 1.0
        )

    return [
        {rule: find_best_cutoff(rule, cost) for rule in RULES}
        for cost in FALSE_REJECTION_COSTS
    ]
