"""Quality rules with cutoffs calibrated to bound the false rejection rate.

Implements "Learn then Test" (Angelopoulos et al., 2021). One third of the labelled documents is
used to propose a cutoff for each rule. Increasingly strict calibration steps range from rejecting
nothing to applying these cutoffs, and the good documents in the held-out two thirds determine the
strictest step allowed in each stratum. Steps are tested in a fixed sequence with exact binomial
bounds, using a Bonferroni correction across strata.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial
from itertools import takewhile

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    ceil,
    col,
    count_if,
    lit,
    pmod,
    posexplode,
    size,
    struct,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from lakewarden.llm.batches import make_arrow_udf, sanitize_text
from lakewarden.llm.binomial import binomial_cdf, clopper_pearson_upper_bound
from lakewarden.llm.tables import store, with_struct_fields
from lakewarden.llm.text_counts import COUNT_COLUMNS, count_features
from lakewarden.operators.joins import join_skewed, unique_column_name

MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30

# Each rule sets an upper limit on a ratio: (numerator column, denominator column).
RULES = {
    "symbols": ("n_symbols", "word_chars"),
    "non_letters": ("n_non_letters", "word_chars"),
    "capitals": ("n_capitals", "word_chars"),
    "doubled_words": ("n_doubled_words", "n_words"),
    "repeated_words": ("n_repeat_words", "n_words"),
    "repeated_lines": ("n_dup_lines", "n_lines"),
}
CUTOFF_GRID_SIZE = 200
CALIBRATION_STEPS = 20

_CALIBRATION_SCHEMA = (
    "step int, holdout_good long, holdout_rejected long, risk_bound double"
)


@dataclass(frozen=True)
class RiskConfig:
    """With probability ``1 - error``, no stratum's false rejection rate exceeds ``false_rejection``.

    The guarantee applies to the learned cutoffs on texts that pass the base rules, and assumes that
    the labelled documents are an independent sample of their stratum.
    """

    false_rejection: float = 0.05
    error: float = 0.05


DEFAULT_RISK_CONFIG = RiskConfig()


@dataclass(frozen=True)
class Thresholds:
    """The proposed ``cutoffs`` for each rule and the calibration results for each stratum.

    ``strata`` contains ``stratum``, its calibration ``step``, the number of good holdout documents
    (``holdout_good``), how many of those that step rejects (``holdout_rejected``), the exact
    ``risk_bound``, and the resulting ``cutoffs``.
    """

    cutoffs: Mapping[str, float]
    strata: DataFrame


def measure(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Add the ``text_counts`` features and a ``base_failed`` flag for short or repetitive texts.

    A null or empty text gets 0 for every count and fails the base rules.
    """
    schema = ", ".join(f"{name} long" for name in COUNT_COLUMNS)
    count_udf = make_arrow_udf(docs.sparkSession, count_features, schema)
    features = with_struct_fields(docs, count_udf(sanitize_text(text_col)))
    is_repetitive = 100 * col("n_repeat_words") > MAX_REPEATED_PERCENT * col("n_words")
    return features.withColumn(
        "base_failed", (col("n_words") < MIN_WORDS) | is_repetitive
    )


def calibrate(
    features: DataFrame,
    labels: DataFrame,
    stratum_col: str = "lang",
    risk: RiskConfig = DEFAULT_RISK_CONFIG,
) -> Thresholds:
    """Calibrate cutoffs using all of ``labels`` (doc_id, quality: 1 good, 0 bad, null unknown).

    Each document counts once, and conflicting labels resolve to good. Rows with a null stratum
    form their own stratum.
    """
    labels_by_doc = labels.filter(col("quality").isin(0, 1)).groupBy("doc_id")
    columns = "doc_id", col(stratum_col).alias("stratum"), *COUNT_COLUMNS
    base_passed = features.filter(~col("base_failed")).select(*columns)
    labelled = base_passed.join(
        labels_by_doc.agg((F.max("quality") == 1).alias("good")), "doc_id"
    ).distinct()
    labelled = store(labelled, "quality-labelled")
    is_holdout = pmod(xxhash64("doc_id"), lit(3)) != 0
    cutoffs = _propose_cutoffs(labelled.filter(~is_holdout))

    steps = map(lit, range(1, CALIBRATION_STEPS + 1))
    rejection_counts = [count_if(_is_rejected(cutoffs, step)) for step in steps]
    holdout = labelled.filter(is_holdout & col("good")).groupBy("stratum")
    holdout_counts = store(
        holdout.agg(array(F.count("*"), *rejection_counts).alias("counts")),
        "quality-trials",
    )
    per_stratum_risk = RiskConfig(
        risk.false_rejection, risk.error / max(holdout_counts.count(), 1)
    )
    calibrate_udf = make_arrow_udf(
        features.sparkSession,
        partial(_calibrate_strata, per_stratum_risk),
        _CALIBRATION_SCHEMA,
    )
    calibrated = with_struct_fields(holdout_counts, calibrate_udf("counts")).drop(
        "counts"
    )
    cutoff_exprs = [
        _cutoff_at(cutoffs.get(rule, 1.0), col("step")).alias(rule) for rule in RULES
    ]
    strata = calibrated.withColumn("cutoffs", struct(*cutoff_exprs))
    return Thresholds(cutoffs, store(strata, "quality-strata"))


def apply_thresholds(
    features: DataFrame, thresholds: Thresholds, stratum_col: str = "lang"
) -> DataFrame:
    """Add quality results to the output of ``measure``, which need not be the calibration data.

    ``kept`` is true if the row passes the base rules and ``failed_rules`` is empty. ``risk_bound``
    is the bound for the row's stratum. If a stratum has too few labels for any step to pass
    calibration, only the base rules apply and the bound is 0.
    """
    join_key = unique_column_name(features, "stratum_key")
    calibration_col = unique_column_name(features, "certificate")
    # Wrap the stratum in an array to make the join null-safe.
    calibrations = thresholds.strata.select(
        array("stratum"), struct("step", "risk_bound")
    )
    keyed = features.withColumn(join_key, array(stratum_col))
    joined = join_skewed(
        keyed,
        calibrations.toDF(join_key, calibration_col),
        join_key,
        "doc_id",
        how="left",
    )
    violations = _rule_violations(
        thresholds.cutoffs, zeroifnull(col(calibration_col).step)
    )
    failed_rules = array_compact(
        array(*(when(is_violated, rule) for rule, is_violated in violations.items()))
    )
    result_columns = {
        "kept": ~col("base_failed") & (size(failed_rules) == 0),
        "failed_rules": failed_rules.cast("array<string>"),
        "risk_bound": zeroifnull(col(calibration_col).risk_bound),
    }
    return joined.withColumns(result_columns).drop(join_key, calibration_col)


def apply_quality_rules(
    docs: DataFrame,
    labels: DataFrame,
    stratum_col: str = "lang",
    risk: RiskConfig = DEFAULT_RISK_CONFIG,
) -> DataFrame:
    """Run ``measure``, ``calibrate`` and ``apply_thresholds``, reading each text once.

    Returns one row per row of ``docs``, including duplicates. Of the input columns, only ``doc_id``
    and ``stratum`` are retained. If no documents are labelled bad, only the base rules apply.
    """
    projected = docs.select("doc_id", "text", col(stratum_col).alias("stratum"))
    features = store(measure(projected).drop("text"), "quality-measures")
    return apply_thresholds(
        features, calibrate(features, labels, "stratum", risk), "stratum"
    )


def _rule_ratio(rule: str) -> Column:
    return zeroifnull(try_divide(*RULES[rule]))


def _cutoff_at(proposed_cutoff: float, step: Column) -> Column:
    """Interpolate geometrically from 1, which no ratio exceeds, to the proposed cutoff."""
    return F.pow(lit(proposed_cutoff), step / CALIBRATION_STEPS)


def _rule_violations(cutoffs: Mapping[str, float], step: Column) -> dict[str, Column]:
    return {
        rule: _rule_ratio(rule) > _cutoff_at(cutoff, step)
        for rule, cutoff in cutoffs.items()
    }


def _is_rejected(cutoffs: Mapping[str, float], step: Column) -> Column:
    return array_contains(
        array(lit(False), *_rule_violations(cutoffs, step).values()), True
    )


def _propose_cutoffs(labelled: DataFrame) -> dict[str, float]:
    """Find the cutoff for each rule that maximises ``bad rejected - 2 * good rejected``.

    Ties resolve to the middle cutoff, and rules with no positive gain are omitted.
    """
    bins = posexplode(
        array(*(ceil(_rule_ratio(rule) * CUTOFF_GRID_SIZE) for rule in RULES))
    )
    rejection_gain = F.sum(when(col("good"), -2).otherwise(1))
    binned = labelled.select("good", bins.alias("rule", "cell"))
    histogram = binned.groupBy("rule", "cell").agg(rejection_gain)
    bin_gains = np.zeros((len(RULES), CUTOFF_GRID_SIZE + 1))
    for rule, bin_idx, value in histogram.collect():
        bin_gains[rule, bin_idx] = value
    gains = (bin_gains.sum(axis=1, keepdims=True) - bin_gains.cumsum(axis=1))[:, 1:]
    gains_by_rule = {rule: gain for rule, gain in zip(RULES, gains) if gain.max() > 0}
    best_indices = {
        rule: np.flatnonzero(gain == gain.max()) for rule, gain in gains_by_rule.items()
    }
    return {
        rule: float(ties[len(ties) // 2] + 1) / CUTOFF_GRID_SIZE
        for rule, ties in best_indices.items()
    }


def _calibrate_strata(risk: RiskConfig, strata: pa.ListArray) -> pa.StructArray:
    """Test each stratum's calibration steps in order, stopping at the first failure.

    Each list in ``strata`` holds the number of trials followed by the rejection count per step.
    """
    results = []
    for n_trials, *rejection_counts in strata.to_pylist():
        p_values = (
            binomial_cdf(count, n_trials, risk.false_rejection)
            for count in rejection_counts
        )
        step = len(list(takewhile(lambda p_value: p_value <= risk.error, p_values)))
        n_rejected = rejection_counts[step - 1] if step else 0
        risk_bound = (
            clopper_pearson_upper_bound(n_rejected, n_trials, risk.error)
            if step
            else 0.0
        )
        results.append((step, n_trials, n_rejected, risk_bound))
    field_types = {
        "step": pa.int32(),
        "holdout_good": pa.int64(),
        "holdout_rejected": pa.int64(),
    }
    return pa.array(results, pa.struct({**field_types, "risk_bound": pa.float64()}))
