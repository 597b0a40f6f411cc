"""Partition likes into tiles and count recipe co-occurrences (shared fans) within each tile.

Recipes are split into ``n_groups`` groups. Tile ``low * n_groups + high`` holds the pairs between two groups,
in both directions.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from ratingflow.kernels.arrays import pack, iter_runs, unpack, unpack_column

# Recipe columns required by each tile. ``whole`` is true if all of the recipe's fans are in one group.
RECIPE_COLUMNS = "recipe_id", "fans", "signature", "whole"

_ENTRIES_PER_BATCH = 1 << 19


def partition_likes(likes: pa.Table, n_groups: int) -> pa.Table:
    """Partition a user bucket's likes into one packed row per tile and group.

    A like is included in a tile only if it pairs with another like from the same user in that tile.
    """
    likes = likes.combine_chunks().sort_by(
        [("group", "ascending"), ("user_id", "ascending")]
    )
    users = np.unique(likes["user_id"].to_numpy(), return_inverse=True)[1]
    recipe_columns = {name: likes[name].to_numpy() for name in RECIPE_COLUMNS}
    group_ids = likes["group"].to_numpy()
    bucket = likes["bucket"][0].as_py()
    rows = []
    for other, other_span in iter_runs(group_ids):
        pair_counts = np.bincount(users[other_span], minlength=users.max() + 1)[users]
        pair_counts[other_span] -= 1
        matched = np.flatnonzero(pair_counts)
        for group, span in iter_runs(group_ids[matched]):
            key = {
                "tile": min(group, other) * n_groups + max(group, other),
                "group": group,
                "bucket": bucket,
            }
            packed = {
                name: pack(values[matched[span]])
                for name, values in recipe_columns.items()
            }
            rows.append(
                {
                    **key,
                    "user_gaps": pack(np.diff(users[matched[span]], prepend=0)),
                    **packed,
                }
            )
    return pa.Table.from_pylist(rows)


class _TileLikes:
    """One group's likes within a tile, sorted by user. Recipes are indexed in id order."""

    def __init__(self, rows: pa.Table) -> None:
        rows = rows.sort_by("bucket")
        buckets = zip(rows["bucket"].to_pylist(), rows["user_gaps"].to_pylist())
        self.users = np.concatenate(
            [(bucket << 32) + np.cumsum(unpack(deltas)) for bucket, deltas in buckets]
        )
        ids, self.recipes = np.unique(
            unpack_column(rows["recipe_id"]), return_inverse=True
        )
        indices = np.empty_like(ids)
        indices[self.recipes] = np.arange(len(self.recipes))
        self.ids, self.fans, self.signatures, self.whole = (
            unpack_column(rows[name])[indices] for name in RECIPE_COLUMNS
        )


def count_cooccurrences(rows: pa.Table, k: int, min_shared: int) -> pa.Table:
    """Return ``(recipe_id, other_id, shared_fans, overlap, all_fans)`` for the recipe pairs in one tile.

    Pairs of ``whole`` recipes are limited to each recipe's top ``k`` by Jaccard similarity. Shared fans encoded in
    the signature bitmaps count towards that ranking, but are reported separately as ``overlap``. ``all_fans`` is
    the sum of both recipes' fan counts.
    """
    sides = [
        _TileLikes(rows.filter(pc.field("group") == group))
        for group in rows["group"].unique()
    ]
    side_pairs = zip(sides, sides[::-1])
    return pa.concat_tables(
        batch
        for left, right in side_pairs
        for batch in _count_pairs_in_batches(left, right, k, min_shared)
    )


def _count_pairs_in_batches(
    left: _TileLikes, right: _TileLikes, k: int, min_shared: int
) -> Iterator[pa.Table]:
    """Count co-occurrences in batches of recipes. Each recipe produces at most one entry per like in ``right``."""
    starts, ends = (
        np.searchsorted(right.users, left.users, side) for side in ("left", "right")
    )
    entry_counts = np.bincount(left.recipes, ends - starts).astype(np.int64)
    batch_ids = (np.cumsum(entry_counts) - entry_counts) // _ENTRIES_PER_BATCH
    recipe_order = np.argsort(left.recipes)
    for _, span in iter_runs(batch_ids[left.recipes[recipe_order]]):
        likes = recipe_order[span]
        n_right = len(right.ids)
        lengths = ends[likes] - starts[likes]
        matches = right.recipes[
            np.repeat(ends[likes] - np.cumsum(lengths), lengths)
            + np.arange(lengths.sum())
        ]
        pair_keys, counts = np.unique(
            np.repeat(left.recipes[likes] * n_right, lengths) + matches,
            return_counts=True,
        )
        i, j = np.divmod(pair_keys, n_right)

        overlap = np.int32(np.bitwise_count(left.signatures[i] & right.signatures[j]))
        shared = counts + overlap
        all_fans = left.fans[i] + right.fans[j]
        both_whole = left.whole[i] & right.whole[j]
        is_distinct = left.ids[i] != right.ids[j]
        ranked = np.flatnonzero(both_whole & is_distinct & (shared >= min_shared))
        jaccard = shared[ranked] / (all_fans[ranked] - shared[ranked])
        ranked = ranked[np.lexsort((-jaccard, i[ranked]))]
        top_k = ranked[
            np.arange(len(ranked)) - np.searchsorted(i[ranked], i[ranked]) < k
        ]
        selected = np.append(top_k, np.flatnonzero(~both_whole & is_distinct))
        columns = [
            left.ids[i[selected]],
            right.ids[j[selected]],
            counts[selected],
            overlap[selected],
            all_fans[selected],
        ]
        yield pa.table(
            columns, ["recipe_id", "other_id", "shared_fans", "overlap", "all_fans"]
        )
