"""Exact binomial probabilities and confidence bounds as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_BISECTION_STEPS = 30


def log_binomial_cdf(k: Column, n: Column, p: Column) -> Column:
    """Return the log-probability of at most ``k`` events in ``n`` trials, for ``0 <= k <= n`` and ``0 < p < 1``.

    Terms are summed in log space to avoid underflow for large ``n``.
    """

    def add_term(acc: Column, i: Column) -> Column:
        log_pmf = acc.term + F.log((n - i + 1) / i * p / (1 - p))
        log_cdf = F.greatest(log_pmf, acc.total) + F.log1p(
            F.exp(-F.abs(log_pmf - acc.total))
        )
        return F.struct(log_pmf.alias("term"), log_cdf.alias("total"))

    log_pmf_zero = n * F.log1p(-p)
    initial = F.struct(log_pmf_zero.alias("term"), log_pmf_zero.alias("total"))
    return F.when(
        k > 0, F.aggregate(F.sequence(F.lit(1), k), initial, add_term).total
    ).otherwise(log_pmf_zero)


def clopper_pearson_upper_bound(k: Column, n: Column, alpha: float) -> Column:
    """Return the Clopper-Pearson upper bound on the event rate, given ``k`` events in ``n`` trials.

    The bound holds with confidence at least ``1 - alpha``. It is found by bisection and always rounded up.
    With no trials, the bound is 1.
    """

    def bisect_step(bracket: Column, _: Column) -> Column:
        midpoint = (bracket[0] + bracket[1]) / 2
        is_below_bound = log_binomial_cdf(k, n, midpoint) > F.log(F.lit(alpha))
        return F.when(is_below_bound, F.array(midpoint, bracket[1])).otherwise(
            F.array(bracket[0], midpoint)
        )

    return F.aggregate(
        F.sequence(F.lit(1), F.lit(_BISECTION_STEPS)),
        F.array(F.lit(0.0), F.lit(1.0)),
        bisect_step,
    )[1]
