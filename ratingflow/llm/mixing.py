"""Mix sources to target weights, preferring each source's higher-quality documents.

Every source gets a word budget. It is filled with as many complete epochs as fit, and the remainder is a weighted
sample without replacement (Efraimidis and Spirakis, 2006): each document draws an exponential key divided by
its quality, and documents are selected in key order until the budget is reached.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    create_map,
    explode,
    floor,
    greatest,
    least,
    lit,
    log,
    nanvl,
    sequence,
    shiftrightunsigned,
    struct,
    try_divide,
    try_element_at,
    xxhash64,
)

from ratingflow.config import SEED
from ratingflow.llm.corpus import doc_key, null_safe_key, hint_shuffle_hash
from ratingflow.llm.prefix_sums import with_exclusive_prefix_sums
from ratingflow.llm.staging import stage, workspace
from ratingflow.llm.text_statistics import text_statistics
from ratingflow.operators.skew import join_lookup

# Adds a ``weight`` column to a DataFrame that has one row per ``source``.
Weighting = Callable[[DataFrame], DataFrame]

_MIN_QUALITY = 1e-3
_UNIFORM_BITS = 52


def named_weights(weights: Mapping[str, float], default: float = 0.0) -> Weighting:
    """Assign weights by source name. Unlisted sources and the null source get ``default``."""

    def add_weights(sources: DataFrame) -> DataFrame:
        weight_map = create_map(
            *(
                lit(value)
                for name, weight in weights.items()
                for value in (name, float(weight))
            )
        )
        source_weight = try_element_at(
            weight_map.cast("map<string, double>"), col("source")
        )
        return sources.withColumn("weight", coalesce(source_weight, lit(default)))

    return add_weights


def cyclic_weights(weights: Sequence[float]) -> Weighting:
    """Assign weights round-robin to the sources, sorted by code point with nulls last."""

    def add_weights(sources: DataFrame) -> DataFrame:
        ranked = with_exclusive_prefix_sums(
            sources, [asc_nulls_last("source")], before=lit(1)
        )
        index = (col("before") % len(weights)).cast("int")
        return ranked.withColumn(
            "weight", lit([float(weight) for weight in weights])[index]
        ).drop("before")

    return add_weights


def prose_quality() -> Column:
    """Return a score from 0 to 1: the fraction of non-repeated words times the fraction of non-symbol characters."""
    return (1 - try_divide("n_repeat_words", "n_words")) * (
        1 - try_divide("n_symbols", "word_chars")
    )


@dataclass(frozen=True)
class MixConfig:
    """Mixing settings. A budget of ``budget_share`` times the corpus word count is split across sources by weight.

    Each source is capped at ``max_epochs`` epochs, and any shortfall is redistributed among the others.
    ``quality`` names a column of sampling weights. If it is not set, ``prose_quality`` is used.
    """

    weighting: Weighting
    budget_share: float = 1.0
    max_epochs: int = 2
    quality: str | None = None
    seed: int = SEED

    def __post_init__(self) -> None:
        if self.budget_share < 0 or self.max_epochs < 1:
            raise ValueError(
                f"budget_share must not be negative and max_epochs must be positive: {self}"
            )


def plan_mix(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Return ``(doc_id, size, source_size, target, taken, copies, source)`` for every row, with sizes in words.

    Documents are never split, so a source misses its target by at most half a document. The same seed gives
    the same plan on any cluster. Null is treated as a regular source. A source with no words or no positive weight is
    not sampled. Null or empty text has size 0. A null, NaN or non-positive quality is clamped to a small minimum.
    Duplicate rows are separate documents, other columns are ignored, and empty input gives empty output.
    """
    sampled_words = (col("copies") * col("size")).alias("taken")
    return _build_plan(docs, config).select(
        "doc.doc_id", "size", "source_size", "target", sampled_words, "copies", "source"
    )


def mix_sources(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Return the mix that ``plan_mix`` describes: each document, with all its columns, repeated ``copies`` times.

    Rows with the same id, text and source are treated as interchangeable.
    """
    join_keys = ["doc", "source_key"]
    selected = stage(
        _build_plan(docs, config).filter(col("copies") > 0).select(*join_keys, "copies")
    )
    keyed_rows = docs.select(
        doc_key(), null_safe_key("source").alias("source_key"), struct("*").alias("row")
    )
    copy_index = explode(sequence(lit(1), "copies"))
    return (
        keyed_rows.dropDuplicates(join_keys)
        .join(hint_shuffle_hash(selected), join_keys)
        .select("row", copy_index)
        .select("row.*")
    )


def _build_plan(docs: DataFrame, config: MixConfig) -> DataFrame:
    quality_cols = (
        [col(config.quality).cast("double").alias("given")] if config.quality else []
    )
    source_cols = [
        col("source").cast("string").alias("source"),
        null_safe_key("source").alias("source_key"),
    ]
    quality = greatest(
        nanvl("given", lit(0.0)) if quality_cols else prose_quality(), lit(_MIN_QUALITY)
    )
    uniform = (
        shiftrightunsigned(xxhash64(lit(config.seed), "doc"), 64 - _UNIFORM_BITS) + 0.5
    ) / 2**_UNIFORM_BITS
    with workspace(docs.sparkSession) as stage_result:
        doc_stats = stage(
            text_statistics(docs, *source_cols, *quality_cols).select(
                "doc",
                "source",
                "source_key",
                col("n_words").alias("size"),
                (-log(uniform) / quality).alias("draw"),
            )
        )
        sources = stage(
            doc_stats.groupBy("source_key", "source").agg(
                F.sum("size").alias("source_size")
            )
        )
        with_targets = join_lookup(
            doc_stats,
            _compute_source_targets(stage(config.weighting(sources)), config),
            "source_key",
        )
        cumulative = with_exclusive_prefix_sums(
            with_targets, [col("draw")], ["source_key"], before=col("size")
        )
        full_epochs = coalesce(floor(try_divide("target", "source_size")), lit(0))
        is_sampled = col("before") + col("size") / 2 < col(
            "target"
        ) - full_epochs * col("source_size")
        return stage_result(
            cumulative.withColumn(
                "copies", (full_epochs + is_sampled.cast("int")).cast("int")
            ).drop("draw", "before")
        )


def _compute_source_targets(sources: DataFrame, config: MixConfig) -> DataFrame:
    """Allocate the word budget by water-filling and return ``(source_key, source_size, target)``.

    Sources reach their caps in order of cap / weight. For each prefix of that order, assume its sources are capped
    and the rest share the remaining budget. Every prefix but the correct one underestimates the words per unit of
    weight, so the maximum is the true level.
    """
    cap = config.max_epochs * col("source_size")
    weight = greatest("weight", lit(0.0))
    total_size, total_weight = sources.agg(F.sum("source_size"), F.sum(weight)).first()
    cumulative = with_exclusive_prefix_sums(
        sources.filter(weight > 0), [cap / weight], supplied=cap, served=weight
    )
    remaining_budget = config.budget_share * (total_size or 0) - col("supplied")
    (words_per_weight,) = cumulative.agg(
        F.max(try_divide(remaining_budget, (total_weight or 0) - col("served")))
    ).first()
    target = least(cap.cast("double"), weight * (words_per_weight or 0.0))
    return sources.select("source_key", "source_size", target.alias("target"))
