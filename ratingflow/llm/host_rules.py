"""Apply heuristic quality rules to documents, and score hosts by their document failure rate.

A failure rate observed on three documents is less reliable than one observed on three thousand. Each host's rate is
therefore shrunk towards the corpus mean using a beta prior, whose strength is estimated from the per-host counts.
"""

from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if

from ratingflow.llm.corpus import null_safe_key
from ratingflow.llm.staging import stage
from ratingflow.llm.text_statistics import STATISTICS, text_statistics
from ratingflow.operators.skew import join_lookup

# Bounds on the prior's effective sample size, in documents. It would be infinite if all hosts had similar rates.
_WEAKEST_PRIOR, _STRONGEST_PRIOR = 2.0, 1000.0


@dataclass(frozen=True)
class QualityRules:
    """Quality thresholds for documents and hosts.

    Documents with too few words or too much repetition are rejected. Excess symbols and duplicate lines are weaker
    signals, since code and lyrics have them too, so they only count towards the host's failure rate.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    max_symbol_percent: int = 10
    max_dup_lines: int = 10
    max_host_failure_rate: float = 0.5


class BetaPrior(NamedTuple):
    """Failure and pass pseudocounts added to each host's observed counts."""

    failures: float
    passes: float


def apply_host_rules(
    docs: DataFrame, host_col: str = "source", rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return ``(doc_id, <text statistics>, base_failed, kept, host, host_failure_rate)`` for each row of ``docs``.

    A document is kept if it passes the length and repetition rules and its host's smoothed failure rate is within
    the threshold. Null or empty text has no words and fails. Documents with a null host are grouped as one host.
    Duplicate rows are each counted and returned, other columns are ignored, and empty input gives empty output.
    """
    base_failed = (col("n_words") < rules.min_words) | (
        100 * col("n_repeat_words") > rules.max_repeat_percent * col("n_words")
    )
    is_suspicious = (
        100 * col("n_symbols") > rules.max_symbol_percent * col("word_chars")
    ) | (col("n_dup_lines") > rules.max_dup_lines)
    doc_stats = stage(
        text_statistics(
            docs, col(host_col).alias("host"), null_safe_key(host_col).alias("host_key")
        )
    )
    host_counts = stage(
        doc_stats.groupBy("host_key").agg(
            count("*").alias("documents"),
            count_if(base_failed | is_suspicious).alias("failures"),
        )
    )
    prior = fit_beta_prior(host_counts)
    smoothed_rate = (col("failures") + prior.failures) / (col("documents") + sum(prior))
    host_rates = host_counts.select(
        "host_key", smoothed_rate.alias("host_failure_rate")
    )
    return join_lookup(doc_stats, host_rates, "host_key").select(
        "doc.doc_id",
        *STATISTICS,
        base_failed.alias("base_failed"),
        (
            ~base_failed & (col("host_failure_rate") <= rules.max_host_failure_rate)
        ).alias("kept"),
        "host",
        "host_failure_rate",
    )


def fit_beta_prior(host_counts: DataFrame) -> BetaPrior:
    """Fit a beta-binomial to ``(documents, failures)`` rows by the method of moments (Kleinman, 1973).

    The more the host rates vary beyond sampling noise (overdispersion), the weaker the prior.
    """
    documents = col("documents").cast("double")
    failures = col("failures").cast("double")
    sum_exprs = map(
        F.sum,
        (documents, failures, documents * documents, failures * failures / documents),
    )
    n_hosts, n_docs, n_failures, sum_sq_sizes, weighted_sq_rates = host_counts.agg(
        count("*"), *sum_exprs
    ).first()
    if not n_hosts:
        return BetaPrior(_WEAKEST_PRIOR / 2, _WEAKEST_PRIOR / 2)
    mean = n_failures / n_docs
    variance = mean * (1 - mean)
    excess_variation = weighted_sq_rates - n_docs * mean**2 - variance * (n_hosts - 1)
    max_excess = variance * (n_docs - sum_sq_sizes / n_docs - (n_hosts - 1))
    strength = (
        max_excess / excess_variation - 1
        if min(excess_variation, max_excess) > 0
        else _STRONGEST_PRIOR
    )
    strength = min(max(strength, _WEAKEST_PRIOR), _STRONGEST_PRIOR)
    return BetaPrior(strength * mean, strength * (1 - mean))
