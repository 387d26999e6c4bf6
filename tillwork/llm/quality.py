"""Quality filters with cutoffs calibrated per stratum to bound the false rejection rate.

Two base rules always apply: a text must have at least 20 words, and at most 30% of them may be in
repeated 8-grams. The bound covers only additional rejections by the calibrated rules.
"""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwork.llm.chunks import apply_text_udf
from tillwork.llm.frames import might_contain
from tillwork.llm.risk_control import calibrate
from tillwork.llm.words import HashedWords, mix64, hash_words
from tillwork.operators.joins import null_safe_join

# Maps each rule to its score expression (higher is worse) and candidate cutoffs for calibration.
QUALITY_RULES = {
    "symbols": (
        "try_divide(n_symbols, n_words)",
        (0.02, 0.05, 0.1, 0.15, 0.2, 0.3, 0.5, 1, 2),
    ),
    "duplicate_lines": (
        "try_divide(n_dup_lines, n_lines)",
        (0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.8),
    ),
    "repeated_words": (
        "try_divide(n_repeat_words, n_words)",
        (0.05, 0.1, 0.15, 0.2, 0.25),
    ),
    "long_words": ("try_divide(word_chars, n_words)", (6, 7, 8, 9, 10, 12, 15, 20, 40)),
    "short_words": (
        "try_divide(n_words, word_chars)",
        (0.22, 0.25, 0.28, 0.33, 0.4, 0.5, 0.7),
    ),
    "digits": (
        "try_divide(n_digits, word_chars)",
        (0.1, 0.15, 0.2, 0.3, 0.4, 0.5, 0.7),
    ),
    "capitals": ("try_divide(n_capitals, word_chars)", (0.1, 0.15, 0.2, 0.3, 0.5, 0.7)),
    "short_lines": ("try_divide(n_lines, n_words)", (0.15, 0.2, 0.25, 0.33, 0.5, 0.75)),
}
METRIC_COLUMNS = (
    *("n_words", "n_repeat_words", "n_lines", "n_dup_lines"),
    *("word_chars", "n_symbols", "n_digits", "n_capitals"),
)

_BASE_FAILED_SQL = "n_words < 20 OR 100 * n_repeat_words > 30 * n_words"
_REPEAT_WINDOW = 8
# Bytes counted by word_chars, n_symbols, n_digits and n_capitals, in that order. A word character
# is any byte other than whitespace or a UTF-8 continuation byte.
_BYTE_CLASSES = (
    bytes(range(256)).translate(None, b" \t\n\v\f\r" + bytes(range(0x80, 0xC0))),
    b"#*$%&|<>",
    b"0123456789",
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
)


def calibrate_rules(
    docs: DataFrame,
    labels: DataFrame,
    stratum_col: str = "lang",
    max_false_rejection: float = 0.05,
    confidence: float = 0.95,
) -> DataFrame:
    """Calibrate rule cutoffs for each value of ``stratum_col`` using ``risk_control.calibrate``.

    The holdout is every row that passes the base rules and has a ``quality`` in ``labels``: 1 for
    good, 0 for bad. Null labels are ignored, and conflicting labels count as good. Null values of
    ``stratum_col`` form their own stratum.
    """
    valid_labels = labels.filter("quality IS NOT NULL")
    doc_labels = valid_labels.groupBy("doc_id").agg(
        (F.max("quality") > 0).alias("good")
    )
    labelled_docs = docs.filter(
        might_contain(valid_labels, F.col("doc_id").cast("long"))
    )
    holdout = _score_documents(labelled_docs, stratum_col, F.col("doc_id")).filter(
        "NOT base_failed"
    )
    cutoff_grids = {rule: grid for rule, (_, grid) in QUALITY_RULES.items()}
    return calibrate(
        holdout.join(doc_labels, "doc_id"),
        cutoff_grids,
        max_false_rejection,
        confidence,
    )


def evaluate_quality(
    docs: DataFrame, cutoffs: DataFrame, stratum_col: str = "lang"
) -> DataFrame:
    """Return each row's ``doc_id``, metrics, ``base_failed`` and ``kept`` flags, and diagnostics.

    The diagnostics are ``failed_rules`` and the stratum's ``risk_bound``. A score equal to its
    cutoff passes. Null and empty texts have no words and fail the base rules. Only the base rules
    apply to a stratum without cutoffs. Duplicate rows are evaluated independently.
    """
    evaluated = _apply_quality_rules(docs, cutoffs, stratum_col, F.col("doc_id"))
    return evaluated.select(
        "doc_id", *METRIC_COLUMNS, "base_failed", "kept", "failed_rules", "risk_bound"
    )


def drop_low_quality(
    docs: DataFrame, cutoffs: DataFrame, stratum_col: str = "lang"
) -> DataFrame:
    """Return the input rows that pass ``evaluate_quality``, unchanged."""
    return (
        _apply_quality_rules(docs, cutoffs, stratum_col, F.struct("*").alias("doc"))
        .filter("kept")
        .select("doc.*")
    )


def _apply_quality_rules(
    docs: DataFrame, cutoffs: DataFrame, stratum_col: str, passthrough: Column
) -> DataFrame:
    scored = null_safe_join(
        _score_documents(docs, stratum_col, passthrough), cutoffs, ["stratum"], "left"
    )
    violations = [
        F.when(F.col(rule) > F.col("cutoffs")[rule], rule) for rule in QUALITY_RULES
    ]
    failed_rules = F.array_compact(F.array(*violations))
    return scored.withColumns(
        {
            "failed_rules": failed_rules,
            "kept": ~F.col("base_failed") & (F.size(failed_rules) == 0),
            "risk_bound": F.coalesce("risk_bound", F.lit(0.0)),
        }
    )


def _score_documents(
    docs: DataFrame, stratum_col: str, passthrough: Column
) -> DataFrame:
    metrics = apply_text_udf(
        _compute_text_metrics, ", ".join(f"{name} long" for name in METRIC_COLUMNS)
    )
    rows = docs.select(
        passthrough,
        F.col(stratum_col).cast("string").alias("stratum"),
        metrics.alias("m"),
    )
    scores = {rule: F.expr(score_sql) for rule, (score_sql, _) in QUALITY_RULES.items()}
    return rows.select("*", "m.*").withColumns(
        {"base_failed": F.expr(_BASE_FAILED_SQL), **scores}
    )


def _compute_text_metrics(texts: list[bytes]) -> list[tuple[int, ...]]:
    words = hash_words(texts)
    n_words = np.bincount(words.owners, minlength=len(texts))
    n_repeat_words = np.bincount(
        words.owners[_repeated_ngram_mask(words)], minlength=len(texts)
    )
    metrics = []
    for text, *word_counts in zip(texts, n_words.tolist(), n_repeat_words.tolist()):
        lines = [line for line in text.split(b"\n") if line.strip()]
        byte_counts = (
            len(text) - len(text.translate(None, byte_class))
            for byte_class in _BYTE_CLASSES
        )
        metrics.append(
            (*word_counts, len(lines), len(lines) - len(set(lines)), *byte_counts)
        )
    return metrics


def _repeated_ngram_mask(words: HashedWords) -> np.ndarray:
    """Return a mask of the words covered by an n-gram that repeats within the same text."""
    starts, hashes = words.windows(_REPEAT_WINDOW)
    salted_hashes = hashes + mix64(words.owners[starts].astype(np.uint64))
    _, inverse, counts = np.unique(
        salted_hashes, return_inverse=True, return_counts=True
    )
    repeated_starts = starts[counts[inverse] > 1]
    mask = np.zeros(len(words.hashes), bool)
    for offset in range(_REPEAT_WINDOW):
        mask[repeated_starts + offset] = True
    return mask
