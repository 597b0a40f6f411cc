"""Cluster near-duplicate documents using an exact Jaccard similarity self-join on word shingles.

1. Order shingles by ascending frequency (``shingle_order``) and group identical sets into one equivalence *class*.
2. Join classes on their prefix shingles and apply the length, position and suffix filters. To handle skew, the
   comparisons for very frequent shingles are tiled across several tasks.
3. Store candidate pairs as bitmasks instead of rows. Classes are grouped into *cells* of 64, with likely matches
   colocated, and each class has one candidate mask per cell. OR-ing the masks deduplicates the pairs.
4. Compute exact overlaps in one task per pair of cells, emitting only a spanning forest of the matches.
"""

from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    bit_or,
    ceil,
    coalesce,
    col,
    explode,
    first,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    shiftright,
    signum,
    struct,
    xxhash64,
)

from ratingflow.llm.corpus import to_keyed_rows, hint_shuffle_hash
from ratingflow.llm.kernels.batches import (
    to_binary_column,
    split_by_size,
    flatten_binary_column,
    find_run_bounds,
    spread,
    rebatch_by_group,
)
from ratingflow.llm.kernels.shingles import (
    PROFILE_CLASSES,
    PairFilter,
    is_similar,
    prefix_length,
    suffix_profiles,
)
from ratingflow.llm.shingle_order import BLOCK_BYTES, build_ordered_shingle_sets
from ratingflow.llm.staging import stage, workspace
from ratingflow.operators.graph import component_labels
from ratingflow.operators.skew import join_lookup

TILE_ROWS = 512

_CELL_OFFSET_BITS = 6
_CELL_OFFSET_MASK = (1 << _CELL_OFFSET_BITS) - 1
_ITEMS_PER_BATCH = 1 << 17


def link_near_duplicates(
    docs: DataFrame,
    width: int = 5,
    percent: int = 80,
    tile_rows: int = TILE_ROWS,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return ``(doc_id, n_shingles, component_id, n_links, is_first, doc)`` for each row, keyed by ``doc``.

    A document's shingles are its distinct sequences of ``width`` consecutive words, ASCII-lowercased. A shorter
    document is a single shingle. Two documents are linked if their Jaccard similarity is at least ``percent`` / 100.
    ``component_id`` is the lowest id in the connected component, ``is_first`` flags that document, and ``n_links``
    counts direct links.

    Text that is null or has no words is never linked. ``component_id`` is null only if all ids in the component are.
    Duplicate rows link to each other, other columns are ignored, and empty input gives empty output.
    """
    if width < 1 or not 1 <= percent <= 100:
        raise ValueError(
            "width must be positive, and percent must lie between 1 and 100."
        )
    with workspace(docs.sparkSession) as stage_result:
        shingle_sets = build_ordered_shingle_sets(docs, width, percent, block_bytes)
        is_linkable = col("shared").isNotNull()
        classes = _assign_class_slots(shingle_sets.filter(is_linkable))
        verified = _verify_candidates(
            _generate_candidates(classes, percent, tile_rows), classes, percent
        )

        labels = component_labels(
            verified.select(col("slot").alias("node"), col("root").alias("other"))
        )
        link_counts = verified.groupBy("slot").agg(F.sum("links").alias("links"))
        labeled = classes.join(labels.toDF("slot", "label"), "slot", "left").join(
            link_counts, "slot", "left"
        )
        n_links = (coalesce("links", lit(0)) + col("copies") - 1).alias("n_links")
        labeled = stage(
            labeled.select(
                "digest", "eldest", coalesce("label", "slot").alias("label"), n_links
            )
        )
        first_docs = stage(
            labeled.groupBy("label").agg(F.min("eldest")["doc"].alias("first"))
        )
        members = join_lookup(
            shingle_sets.filter(is_linkable),
            stage(join_lookup(labeled, first_docs, "label")),
            "digest",
        )
        singletons = shingle_sets.filter(~is_linkable).select(
            "doc", "size", "doc", lit(0)
        )
        return stage_result(
            members.select("doc", "size", "first", "n_links")
            .union(singletons)
            .select(
                "doc.doc_id",
                col("size").alias("n_shingles"),
                col("first.doc_id").alias("component_id"),
                "n_links",
                (col("doc") == col("first")).alias("is_first"),
                "doc",
            )
        )


def drop_near_duplicates(
    docs: DataFrame, width: int = 5, percent: int = 80
) -> DataFrame:
    """Return the first document of each component found by ``link_near_duplicates``, with all its columns.

    Rows with the same id and text are deduplicated.
    """
    first_docs = (
        link_near_duplicates(docs, width, percent).filter("is_first").select("doc")
    )
    return (
        to_keyed_rows(docs)
        .dropDuplicates(["doc"])
        .join(hint_shuffle_hash(first_docs), "doc", "left_semi")
        .select("row.*")
    )


def _assign_class_slots(shingle_sets: DataFrame) -> DataFrame:
    """Return one row per distinct set, with a ``slot`` encoding its cell (high bits) and cell offset (low bits).

    Similar sets usually share their minimum shingle, so sorting by it colocates them in the same cells.
    """
    first_doc = F.min(
        struct(col("doc.doc_id").isNull().alias("nameless"), "doc")
    ).alias("eldest")
    with workspace(shingle_sets.sparkSession) as stage_result:
        agg_exprs = (
            F.count("*").alias("copies"),
            first_doc,
            first("shared").alias("shared"),
        )
        classes = stage(shingle_sets.groupBy("digest", "size").agg(*agg_exprs))
        sort_keys = array_min("shared"), "digest"
        sorted_classes = classes.repartitionByRange(*sort_keys).sortWithinPartitions(
            *sort_keys
        )
        return stage_result(
            sorted_classes.withColumn("slot", monotonically_increasing_id())
        )


def _generate_candidates(classes: DataFrame, percent: int, tile_rows: int) -> DataFrame:
    """Return ``(slot, cell, seats)``, where ``seats`` is a bitmask of the slot's filtered candidates in that cell."""
    with workspace(classes.sparkSession) as stage_result:
        schema = "shingle bigint, slot bigint, size bigint, profile binary"
        entries = stage(
            classes.select("slot", "size", "shared").mapInArrow(
                partial(_prefix_entries, percent), schema
            )
        )
        n_parts = ceil(F.count("*") / tile_rows).alias("parts")
        hot_shingles = stage(
            entries.groupBy("shingle").agg(n_parts).filter(col("parts") > 1)
        )
        tiled = join_lookup(entries, hot_shingles, "shingle", "left").fillna(
            {"parts": 1}
        )
        tiled = tiled.withColumn(
            "part", pmod(xxhash64(shiftright("slot", _CELL_OFFSET_BITS)), "parts")
        )
        tiled = tiled.withColumn("other", explode(sequence(lit(0), col("parts") - 1)))
        tile_id = (
            least("part", "other") * col("parts") + greatest("part", "other")
        ).alias("tile")
        tiled = tiled.select(
            *entries.columns,
            tile_id,
            signum(col("part") - col("other")).cast("int").alias("side"),
        )
        sorted_entries = tiled.repartition("shingle", "tile").sortWithinPartitions(
            "shingle", "tile", "side", "slot"
        )
        candidates = sorted_entries.mapInArrow(
            partial(_filter_pairs, percent), "slot bigint, cell bigint, seats bigint"
        )
        return stage_result(
            candidates.groupBy("slot", "cell").agg(bit_or("seats").alias("seats"))
        )


def _prefix_entries(
    percent: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Emit one row for each shared shingle in a class's prefix."""
    for batch in batches:
        for start, stop in split_by_size(batch["size"].to_numpy(), _ITEMS_PER_BATCH):
            chunk = batch[start:stop]
            shingle_arrays = [shared.values.to_numpy() for shared in chunk["shared"]]
            sizes = chunk["size"].to_numpy()
            counts = prefix_length(sizes, percent) - (
                sizes - list(map(len, shingle_arrays))
            )
            profiles = np.concatenate(
                list(map(suffix_profiles, shingle_arrays, counts))
            ).ravel()
            yield pa.record_batch(
                {
                    "shingle": np.concatenate(
                        [
                            shared[:count]
                            for shared, count in zip(shingle_arrays, counts)
                        ]
                    ),
                    "slot": np.repeat(chunk["slot"].to_numpy(), counts),
                    "size": np.repeat(sizes, counts),
                    "profile": to_binary_column(
                        profiles, np.arange(0, len(profiles) + 1, PROFILE_CLASSES)
                    ),
                }
            )


def _filter_pairs(
    percent: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Filter the cross product of each tile's two sides, or all pairs within a single-sided (diagonal) tile."""
    for entries, bounds in rebatch_by_group(batches, ["shingle", "tile"]):
        slots, sides = entries["slot"].to_numpy(), entries["side"].to_numpy()
        profiles = (
            flatten_binary_column(entries["profile"])[0]
            .view(np.int32)
            .reshape(-1, PROFILE_CLASSES)
        )
        pair_filter = PairFilter(entries["size"].to_numpy(), profiles, percent)
        tile_keys = 3 * spread(np.diff(bounds))[0]
        right_starts, right_stops = (
            np.searchsorted(tile_keys + sides, tile_keys - sides, end)
            for end in ("left", "right")
        )
        for start, stop in split_by_size(right_stops - right_starts, _ITEMS_PER_BATCH):
            entry_indices, offsets = spread((right_stops - right_starts)[start:stop])
            left = entry_indices + start
            right = right_starts[entry_indices + start] + offsets
            left, right = pair_filter.survivors(
                left[left != right], right[left != right]
            )
            cells = slots[right] >> _CELL_OFFSET_BITS
            bits = 1 << (slots[right] & _CELL_OFFSET_MASK)
            run_starts = find_run_bounds(left, cells)[:-1]
            masks = np.bitwise_or.reduceat(bits, run_starts)
            yield pa.record_batch(
                {
                    "slot": slots[left[run_starts]],
                    "cell": cells[run_starts],
                    "seats": masks,
                }
            )


def _verify_candidates(
    candidates: DataFrame, classes: DataFrame, percent: int
) -> DataFrame:
    """Return ``(slot, root, links)``: each class's component root and link count within each pair of cells."""
    own_cell = shiftright("slot", _CELL_OFFSET_BITS)
    members = classes.select("slot", "size", "copies", "shared").join(
        hint_shuffle_hash(candidates), "slot"
    )
    members = members.withColumns(
        {"low": least(own_cell, "cell"), "high": greatest(own_cell, "cell")}
    )
    sorted_members = members.repartition("low", "high").sortWithinPartitions(
        "low", "high", "slot"
    )
    return stage(
        sorted_members.mapInArrow(
            partial(_verify_cells, percent), "slot bigint, root bigint, links bigint"
        )
    )


def _verify_cells(
    percent: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch, bounds in rebatch_by_group(batches, ["low", "high"]):
        for start, stop in pairwise(bounds):
            members = batch[start:stop]
            slots = members["slot"].to_numpy()
            adjacency = _build_adjacency_matrix(members, percent)
            roots = slots
            while (
                (new_roots := np.where(adjacency, roots, roots[:, None]).min(axis=1))
                < roots
            ).any():
                roots = new_roots
            result = pa.record_batch(
                {
                    "slot": slots,
                    "root": roots,
                    "links": adjacency @ members["copies"].to_numpy(),
                }
            )
            yield result.filter(adjacency.any(axis=1))


def _build_adjacency_matrix(members: pa.RecordBatch, percent: int) -> np.ndarray:
    """Return the symmetric adjacency matrix of similar members, comparing each candidate pair once."""
    slots, cells, masks, sizes = (
        members[name].to_numpy() for name in ("slot", "cell", "seats", "size")
    )
    is_candidate = np.triu(
        (cells[:, None] == slots >> _CELL_OFFSET_BITS)
        & (masks[:, None] >> (slots & _CELL_OFFSET_MASK) & 1 == 1),
        1,
    )
    shingle_sets = [np.sort(shared.values.to_numpy()) for shared in members["shared"]]
    adjacency = np.zeros_like(is_candidate)
    for member in np.flatnonzero(is_candidate.any(axis=1)):
        candidates = np.flatnonzero(is_candidate[member])
        candidate_sets = [shingle_sets[candidate] for candidate in candidates]
        shingles = np.concatenate(candidate_sets)
        is_match = (
            shingle_sets[member].take(
                np.searchsorted(shingle_sets[member], shingles), mode="clip"
            )
            == shingles
        )
        overlaps = np.add.reduceat(
            is_match, np.cumsum([0, *map(len, candidate_sets[:-1])]), dtype=np.int64
        )
        adjacency[member, candidates] = is_similar(
            overlaps, sizes[member], sizes[candidates], percent
        )
    return adjacency | adjacency.T
