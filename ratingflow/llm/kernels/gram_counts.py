"""Compute n-gram counts and weights for one partition of a Kneser-Ney model.

N-grams are partitioned by their *pivot*, the second-to-last token. Every context ends with the pivot and every suffix
except the unigram contains it, so most sums can be computed locally. Cross-partition aggregation is needed only for
unigrams and for the contexts of frequent pivots that are salted across several partitions.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from ratingflow.llm.kernels.batches import (
    delta_encode,
    pack_small_ints,
    ranked,
    find_run_bounds,
    delta_decode,
    unpack_small_ints,
    stable_argsort_wide,
)
from ratingflow.llm.kernels.ngrams import (
    EMPTY_CONTEXTS,
    END,
    ID_BITS,
    START,
    lookup_sorted,
    suffix_keys,
)

# Weights are fixed-point integers in units of 1/10,000 nat, so sums do not depend on summation order.
UNITS_PER_NAT = 10_000


class PartitionPlan(NamedTuple):
    """The partition count, the sorted frequent pivots, and the number of partitions each is salted across."""

    number: int
    frequent: np.ndarray
    widths: np.ndarray

    def spread(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the number of partitions that share each n-gram's pivot."""
        return np.maximum(
            lookup_sorted(ngrams[-2:][0], self.frequent, self.widths)[0], 1
        )

    def of(self, ngrams: np.ndarray) -> np.ndarray:
        pivots = ngrams[-2:][0]
        partition_ids = pivots - pivots // self.number * self.number
        # Prefilter on the low 16 bits so that most pivots skip the frequent-pivot lookup.
        maybe_frequent = np.zeros(1 << 16, dtype=bool)
        maybe_frequent[self.frequent & 0xFFFF] = True
        indices = np.flatnonzero(maybe_frequent.take(pivots & 0xFFFF))
        candidates = ngrams[-2:].take(indices, axis=1)
        partition_ids[indices] = (
            partition_ids[indices]
            + (candidates[-1] & ID_BITS) % self.spread(candidates)
        ) % self.number
        return partition_ids


class NgramLevel(NamedTuple):
    """The distinct n-grams of one order and their distinct contexts.

    For each n-gram, ``examples`` indexes a representative full-order n-gram, ``contexts`` indexes its context, and
    ``suffixes`` indexes its suffix (the n-gram without its first token) in the next lower level.
    """

    keys: np.ndarray
    examples: np.ndarray
    counts: np.ndarray
    occurrences: np.ndarray
    suffixes: np.ndarray
    contexts: np.ndarray
    context_keys: np.ndarray
    context_examples: np.ndarray


def pack_counts(ngrams: np.ndarray, counts: np.ndarray) -> dict[str, bytes]:
    """Sum counts by n-gram, then dictionary-encode the tokens and compress the result."""
    first_indices, codes = ranked(ngrams.ravel())
    tokens = ngrams.take(first_indices)
    codes = codes.reshape(ngrams.shape)
    rows = np.roll(codes, 1, axis=0)
    order = np.arange(len(counts))
    bits = len(tokens).bit_length()
    # Each sort pass packs as many of an n-gram's tokens as fit into one integer key.
    for chunk in np.split(rows, range(63 // bits, len(rows), 63 // bits)):
        order = order[
            stable_argsort_wide(
                sum(row << bits * index for index, row in enumerate(chunk))[order]
            )
        ]
    starts = find_run_bounds(*codes.take(order, axis=1))[:-1]
    return {
        "tokens": delta_encode(tokens),
        "numbers": pack_small_ints(codes.take(order[starts], axis=1).ravel()),
        "counts": pack_small_ints(np.add.reduceat(counts[order], starts)),
    }


def unpack_counts(packed: dict) -> tuple[np.ndarray, np.ndarray]:
    counts = unpack_small_ints(packed["counts"])
    return (
        delta_decode(packed["tokens"])[unpack_small_ints(packed["numbers"])].reshape(
            -1, len(counts)
        ),
        counts,
    )


def build_levels(ngrams: np.ndarray, counts: np.ndarray) -> list[NgramLevel]:
    """Build one level per order, unigrams first, from distinct n-grams sorted by context in ``pack_counts``."""
    empty_contexts = EMPTY_CONTEXTS[ngrams[-1] >> 63 & 1]
    keys = [empty_contexts, *suffix_keys(ngrams)]
    context_keys = [empty_contexts, *suffix_keys(ngrams[:-1])]
    levels = []
    examples = np.arange(len(counts))
    occurrences = counts
    for length in range(len(ngrams), 0, -1):
        suffixes, suffix_examples = _factorize(keys[length - 1], examples)
        contexts, context_examples = (_factorize_runs if length > 1 else _factorize)(
            context_keys[length - 1], examples
        )
        ngram_fields = keys[length][examples], examples, counts, occurrences
        levels.insert(
            0,
            NgramLevel(
                *ngram_fields,
                suffixes,
                contexts,
                context_keys[length - 1][context_examples],
                context_examples,
            ),
        )
        # Lower orders use continuation counts: the number of distinct preceding tokens.
        examples = suffix_examples
        counts = np.bincount(suffixes)
        occurrences = np.bincount(suffixes, occurrences)
    return levels


def _factorize(keys: np.ndarray, examples: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return integer codes for ``keys[examples]``, assigned in order of first appearance, and one example per code."""
    (first_indices, ranks), is_first = ranked(keys[examples]), np.zeros(
        len(examples), dtype=bool
    )
    is_first[first_indices] = True
    return (np.cumsum(is_first)[first_indices] - 1)[ranks], examples.compress(is_first)


def _factorize_runs(
    keys: np.ndarray, examples: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Like ``_factorize``, but requires equal keys to be contiguous."""
    bounds = find_run_bounds(keys[examples])
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds)), examples[bounds[:-1]]


def compute_partial_sums(
    ngrams: np.ndarray,
    levels: list[NgramLevel],
    plan: PartitionPlan,
    discounts: np.ndarray,
) -> list[np.ndarray]:
    """Return sorted keys, counts and discount sums to aggregate across partitions. Unigrams are not yet discounted."""
    unigrams, *higher_levels = levels
    partials = [[unigrams.keys, unigrams.counts, np.zeros(len(unigrams.keys))]]
    is_salted = plan.spread(ngrams) > 1
    for level, discount in zip(higher_levels, discounts[1:]):
        totals = np.bincount(level.contexts, level.counts).astype(np.int64)
        discount_mass = np.bincount(
            level.contexts, discount[np.minimum(level.counts, 3) - 1]
        )
        is_shared = is_salted[level.context_examples]
        partials.append(
            [level.context_keys[is_shared], totals[is_shared], discount_mass[is_shared]]
        )
    columns = list(map(np.concatenate, zip(*partials)))
    order = stable_argsort_wide(columns[0])
    return [column[order] for column in columns]


def compute_weights(
    ngrams: np.ndarray,
    levels: list[NgramLevel],
    global_sums: pa.Table,
    discounts: np.ndarray,
    base_prob: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted keys and the weights that a partition contributes to the model.

    ``global_sums`` holds the aggregated output of ``compute_partial_sums`` as ``(gram, total, held_back, owned)``.
    Each key is owned by exactly one partition.
    """
    global_sums = global_sums.sort_by("gram")
    unigrams, contexts = (
        {name: subset[name].to_numpy() for name in global_sums.column_names}
        for subset in (
            global_sums.filter(pc.field("held_back") == 0),
            global_sums.filter(pc.field("held_back") > 0),
        )
    )
    # Every n-gram occurrence is also the next token's context, and most contexts are singletons. Each n-gram's weight
    # therefore includes the singleton backoff, and only the other contexts need to store a correction.
    default_backoffs = [0, *to_log_units(discounts[1:, 0]), 0]
    entries = []
    probs = np.full(len(EMPTY_CONTEXTS), base_prob)
    for depth, level in enumerate(levels):
        counts, owned = level.counts, slice(None)
        if not depth:
            indices = np.searchsorted(unigrams["gram"], level.keys)
            counts = unigrams["total"][indices]
            owned = unigrams["owned"][indices]
        discount = discounts[depth, np.minimum(counts, 3) - 1]
        indices, is_shared = lookup_sorted(
            level.context_keys, contexts["gram"], np.arange(len(contexts["gram"]))
        )
        total = np.where(
            is_shared, contexts["total"][indices], np.bincount(level.contexts, counts)
        )
        discount_mass = np.where(
            is_shared,
            contexts["held_back"][indices],
            np.bincount(level.contexts, discount),
        )
        lower_order_probs = probs[level.suffixes]
        backoff = discount_mass / total
        gain = 1 + (counts - discount) / (
            discount_mass[level.contexts] * lower_order_probs
        )
        probs = gain * backoff[level.contexts] * lower_order_probs

        weights = to_log_units(gain) + default_backoffs[depth + 1] * (
            ngrams[-1][level.examples] & ID_BITS != END
        )
        corrections = to_log_units(backoff) - default_backoffs[depth] * (
            ngrams[-2:][0][level.context_examples] & ID_BITS != START
        )
        should_emit = (corrections != 0) & (~is_shared | contexts["owned"][indices])
        entries += [
            (level.keys[owned], weights[owned]),
            (level.context_keys[should_emit], corrections[should_emit]),
        ]
    return sum_by_key(*map(np.concatenate, zip(*entries)))


def sum_by_key(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct keys and the sum of the values for each key."""
    order = stable_argsort_wide(keys)
    starts = find_run_bounds(keys[order])[:-1]
    return keys[order[starts]], np.add.reduceat(values[order], starts)


def to_log_units(factors: np.ndarray) -> np.ndarray:
    return np.rint(np.log(factors) * UNITS_PER_NAT).astype(np.int64)
