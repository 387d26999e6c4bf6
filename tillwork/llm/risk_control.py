"""Cutoff calibration with bounded false rejections: Learn then Test (Angelopoulos et al., 2021).

Each rule has a grid of candidate cutoffs, fixed before any labels are seen. For each stratum, rule
and cutoff, the good rows of a labelled holdout give an exact binomial upper bound on the false
rejection rate. The Bonferroni correction makes these bounds hold simultaneously, so any cutoffs can
be selected as long as the sum of their bounds stays within the stratum's limit.
"""

import math
from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwork.llm.frames import count_below, store
from tillwork.sources.scratch import supersede

_CUTOFFS_SCHEMA = "stratum string, n_good long, n_bad long, cutoffs map<string, double>, risk_bound double"
_BISECTION_STEPS = 40


def calibrate(
    holdout: DataFrame,
    cutoff_grids: Mapping[str, Sequence[float]],
    max_false_rejection: float,
    confidence: float,
) -> DataFrame:
    """Return each stratum's ``cutoffs``, above which rules reject, and their joint ``risk_bound``.

    ``holdout`` must have a string ``stratum``, a boolean ``good`` and a score column for each rule.
    Each cutoff grid must be ascending. If the holdout is a random sample, then with probability
    ``confidence`` no stratum's false rejection rate exceeds its ``risk_bound``, which is at most
    ``max_false_rejection``. A stratum with too few good rows to establish this gets no cutoffs.
    All rows are used, but tasks receive only pre-aggregated counts per combination of score bins.
    """
    if not (0 < max_false_rejection < 1 and 0 < confidence < 1):
        raise ValueError("the limit and the confidence must lie between 0 and 1")
    score_bins = F.array(
        *(count_below(F.col(rule), grid) for rule, grid in cutoff_grids.items())
    )
    counts = store(
        holdout.groupBy("stratum", score_bins.alias("rungs")).agg(
            F.count_if("good").alias("good"), F.count_if(~F.col("good")).alias("bad")
        )
    )
    n_tests = counts.select("stratum").distinct().count() * sum(
        map(len, cutoff_grids.values())
    )

    def calibrate_stratum(table: pa.Table) -> pa.Table:
        n_good = table["good"].to_numpy()
        n_bad = table["bad"].to_numpy()
        bin_indices = (
            table["rungs"].combine_chunks().flatten().to_numpy().reshape(len(table), -1)
        )
        rejection_masks = {
            (rule, cutoff): bin_indices[:, rule_idx] > cutoff_idx
            for rule_idx, (rule, grid) in enumerate(cutoff_grids.items())
            for cutoff_idx, cutoff in enumerate(grid)
        }
        cutoffs, risk = _select_cutoffs(
            rejection_masks,
            n_good,
            n_bad,
            max_false_rejection,
            (1 - confidence) / n_tests,
        )
        return pa.table(
            {
                "stratum": table["stratum"][:1],
                "n_good": [n_good.sum()],
                "n_bad": [n_bad.sum()],
                "cutoffs": pa.array([cutoffs], pa.map_(pa.string(), pa.float64())),
                "risk_bound": [risk],
            }
        )

    return supersede(
        counts,
        counts.groupBy("stratum").applyInArrow(calibrate_stratum, _CUTOFFS_SCHEMA),
    )


def binomial_upper_bound(failures: int, trials: int, alpha: float) -> float:
    """Return the Clopper-Pearson upper bound: the rate at which ``P(X <= failures) = alpha``."""
    if failures >= trials:
        return 1.0
    k = np.arange(failures + 1)
    log_binom = np.append(0, np.cumsum(np.log((trials - k[:-1]) / k[1:])))
    low, high = 0.0, 1.0
    for _ in range(_BISECTION_STEPS):
        rate = (low + high) / 2
        tail_prob = np.exp(
            log_binom + k * math.log(rate) + (trials - k) * math.log1p(-rate)
        ).sum()
        low, high = (rate, high) if tail_prob > alpha else (low, rate)
    return high


def _select_cutoffs(
    rejection_masks: Mapping[tuple[str, float], np.ndarray],
    n_good: np.ndarray,
    n_bad: np.ndarray,
    max_risk: float,
    alpha: float,
) -> tuple[dict[str, float], float]:
    """Greedily select cutoffs within ``max_risk`` and return them with their total risk.

    Each step adds the cutoff with the highest gain: newly rejected bad rows minus newly rejected
    good rows. ``max_risk`` is an upper limit, not a target, so a rule with no gain stays disabled.
    Ties are broken by lower risk, then by higher cutoff.
    """
    risks = {
        candidate: binomial_upper_bound(n_good[mask].sum(), n_good.sum(), alpha)
        for candidate, mask in rejection_masks.items()
        if n_bad[mask].any() and n_good[mask].sum() <= max_risk * n_good.sum()
    }
    selected, total_risk, gains = {}, 0.0, n_bad - n_good
    while candidates := [
        (gain, -risk, cutoff, rule)
        for (rule, cutoff), risk in risks.items()
        if rule not in selected
        and total_risk + risk <= max_risk
        and (gain := gains[rejection_masks[rule, cutoff]].sum()) > 0
    ]:
        _, _, cutoff, rule = max(candidates)
        selected[rule], total_risk = cutoff, total_risk + risks[rule, cutoff]
        gains = np.where(rejection_masks[rule, cutoff], 0, gains)
    return selected, total_risk
