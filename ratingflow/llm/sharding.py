"""Assign documents to balanced shards while co-locating linked documents, using only DataFrame operations.

This is balanced label propagation (Ugander and Backstrom, 2013). Linked documents start in random shards. In each
round every linked document proposes a move to the shard with the highest neighbour vote, and each shard accepts moves
up to its capacity. Unlinked documents have no shard preference and fill the remaining capacity.
"""

from collections.abc import Sequence
from itertools import accumulate
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    broadcast,
    coalesce,
    col,
    count_if,
    desc,
    inline,
    length,
    lit,
    pmod,
    sha2,
    shiftright,
    struct,
    when,
    xxhash64,
)

from ratingflow.llm.corpus import (
    doc_id,
    doc_key,
    to_keyed_rows,
    hint_shuffle_hash,
    text_bytes,
)
from ratingflow.llm.prefix_sums import with_exclusive_prefix_sums
from ratingflow.llm.staging import stage, workspace
from ratingflow.operators.skew import join_lookup

# Per-document overhead in bytes, in addition to the text.
RECORD_OVERHEAD = 16

# Shards may be overfilled by this fraction during propagation. Otherwise no node could move when nearly all are linked.
_CAPACITY_SLACK = 0.15


def link_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Return ``(doc_id, other_id)`` linking each duplicate to the lowest id with the same text. Null counts as empty."""
    digests = stage(docs.select(doc_id(), sha2(text_bytes(), 256).alias("digest")))
    groups = digests.groupBy("digest").agg(
        F.min("doc_id").alias("other_id"), F.max("doc_id").alias("last")
    )
    return join_lookup(
        digests, stage(groups.filter("other_id < last")), "digest"
    ).select("doc_id", "other_id")


def assign_shards(
    docs: DataFrame,
    links: DataFrame,
    num_shards: int,
    law: Literal["rows", "bytes"] = "rows",
    max_rounds: int = 10,
    carry: Sequence[Column] = (),
) -> DataFrame:
    """Assign every row to a shard and return ``(doc_id, size, *carry, shard, slot, doc)``.

    ``slot`` is the row's position within its shard and ``doc`` is the document key.

    ``links`` holds ``(doc_id, other_id)`` pairs in either direction; those with an unknown or null id are ignored.
    With ``law="rows"``, shard row counts differ by at most one. With ``law="bytes"``, each shard is within one document
    of the mean ``size``. A group of linked documents that is too large for a shard is split.

    Null text is treated as empty. Duplicate rows each get a slot, rows with the same id share its links, and null ids
    have no links. Other columns are ignored, and empty input gives empty output. The result does not depend on the
    partitioning.
    """
    if num_shards < 1 or law not in ("rows", "bytes"):
        raise ValueError(
            "There must be a shard, and the law must be 'rows' or 'bytes'."
        )
    size = (length(text_bytes()).cast("bigint") + RECORD_OVERHEAD).alias("size")
    weight = (size if law == "bytes" else lit(1).cast("bigint")).alias("weight")
    with workspace(docs.sparkSession) as stage_result:
        rows = stage(
            docs.select(
                doc_id().alias("node"),
                doc_key(),
                struct(size, *carry).alias("row"),
                weight,
            )
        )
        total_weight = rows.agg(F.sum("weight")).first()[0] or 0
        quotas = [
            (total_weight + shard) // num_shards
            for shard in reversed(range(num_shards))
        ]
        nodes = _propagate_labels(rows, links, quotas, max_rounds)
        free_capacities = [
            quota - load
            for quota, load in zip(quotas, _get_shard_loads(nodes, num_shards))
        ]
        assigned = _assign_remaining_rows(
            rows.join(hint_shuffle_hash(nodes.select("node", "shard")), "node", "left"),
            free_capacities,
        )
        return stage_result(
            assigned.select("doc.doc_id", "row.*", "shard", "slot", "doc")
        )


def write_shards(docs: DataFrame, assignment: DataFrame, path: str) -> None:
    """Write ``(slot, document)`` rows to a new directory, partitioned by the shard from ``assign_shards``."""
    rows = (
        to_keyed_rows(docs)
        .dropDuplicates(["doc"])
        .join(hint_shuffle_hash(assignment.select("doc", "shard", "slot")), "doc")
    )
    rows = rows.select(
        "shard", "slot", col("row").alias("document")
    ).repartitionByRange("shard", "slot")
    rows.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path)


def _propagate_labels(
    rows: DataFrame, links: DataFrame, quotas: list[int], max_rounds: int
) -> DataFrame:
    """Run label propagation and return ``(node, weight, degree, shard)`` for the linked ids that fit the quotas."""
    endpoints = links.select(
        doc_id().alias("node"), col("other_id").cast("bigint").alias("other")
    )
    reverse_edge = struct(col("other").alias("node"), col("node").alias("other"))
    symmetric_edges = inline(array(struct("node", "other"), reverse_edge))
    edges = stage(endpoints.filter("node <> other").select(symmetric_edges).distinct())
    contributions = rows.select("node", "weight", lit(0).alias("degree")).union(
        edges.select("node", lit(0), lit(1))
    )
    nodes = contributions.groupBy("node").agg(
        F.sum("weight").alias("weight"), F.sum("degree").alias("degree")
    )
    initial_shard = pmod(xxhash64("node"), lit(len(quotas))).cast("int")
    nodes = stage(
        nodes.filter("weight > 0 AND degree > 0").withColumn("shard", initial_shard)
    )

    loads = _get_shard_loads(nodes, len(quotas))
    capacities = [
        max(quota, int((1 + _CAPACITY_SLACK) * sum(loads) / len(quotas)))
        for quota in quotas
    ]
    demands = None
    for _ in range(max_rounds):
        free_capacities = [
            max(capacity - load, 0) for capacity, load in zip(capacities, loads)
        ]
        proposals = stage(_propose_moves(nodes, edges))
        previous_demands = demands
        demands = _get_shard_loads(proposals, len(quotas))
        if demands == previous_demands or not any(map(min, demands, free_capacities)):
            break
        # Break ties on gain in favour of small groups, keeping each group's nodes together.
        moves = _admit_within_capacity(
            proposals,
            demands,
            free_capacities,
            [desc("gain"), col("pull"), col("eldest")],
        )
        with_targets = nodes.join(
            moves.select("node", col("shard").alias("target")), "node", "left"
        )
        nodes = stage(
            with_targets.withColumn("shard", coalesce("target", "shard")).drop("target")
        )
        loads = _get_shard_loads(nodes, len(quotas))
    return _admit_within_capacity(nodes, loads, quotas, [desc("degree")])


def _propose_moves(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Return the nodes whose move to the top-voted ``shard`` reduces the edge cut, with the reduction as ``gain``.

    The node and its neighbours cast degree-weighted votes (summed in ``pull``), and ties go to the lowest id. This
    moves leaves to their hub while the hub stays put, and stops two neighbours from simply swapping shards.
    """
    neighbours = nodes.select(col("node").alias("other"), "shard", "degree")
    neighbour_votes = join_lookup(edges, neighbours, "other").withColumn(
        "links", lit(1)
    )
    self_votes = nodes.withColumns({"other": col("node"), "links": lit(0)})
    votes = self_votes.unionByName(neighbour_votes, allowMissingColumns=True)
    vote_totals = votes.groupBy("node", "shard").agg(
        F.sum("degree").alias("pull"),
        F.min("other").alias("eldest"),
        F.sum("links").alias("links"),
        F.max("weight").alias("weight"),
    )
    best = F.min(struct(-col("pull"), "eldest", "pull", "shard", "links")).alias("best")
    current_shard_links = F.max(when(col("weight").isNotNull(), col("links"))).alias(
        "at_home"
    )
    best_shards = vote_totals.groupBy("node").agg(
        best, current_shard_links, F.max("weight").alias("weight")
    )
    gain = (col("best.links") - col("at_home")).alias("gain")
    return best_shards.select(
        "node", "weight", "best.shard", "best.pull", "best.eldest", gain
    ).filter("gain > 0")


def _admit_within_capacity(
    candidates: DataFrame,
    demands: list[int],
    capacities: list[int],
    priority: list[Column],
) -> DataFrame:
    """Return the candidates whose cumulative ``weight``, in priority order, fits the capacity of their ``shard``."""
    uncontended_shards = [
        shard
        for shard, (demand, capacity) in enumerate(zip(demands, capacities))
        if demand <= capacity
    ]
    contended_shards = [
        shard
        for shard, (demand, capacity) in enumerate(zip(demands, capacities))
        if demand > capacity > 0
    ]
    admitted = candidates.filter(col("shard").isin(uncontended_shards))
    if contended_shards:
        queue = candidates.filter(col("shard").isin(contended_shards))
        queue = with_exclusive_prefix_sums(
            queue, [*priority, col("node")], ["shard"], before=col("weight")
        )
        within_capacity = col("before") + col("weight") <= lit(capacities)[col("shard")]
        admitted = admitted.union(queue.filter(within_capacity).drop("before"))
    return admitted


def _assign_remaining_rows(rows: DataFrame, free_capacities: list[int]) -> DataFrame:
    """Order the unassigned rows by hash and split them into ranges that fill each shard's free capacity.

    Within a shard, previously assigned rows take the first slots, followed by the newly assigned rows.
    """
    with_offsets = with_exclusive_prefix_sums(
        rows, [xxhash64("doc")], ["shard"], before=col("weight"), place=lit(1)
    )
    midpoint = col("before") + shiftright("weight", 1)
    fallback_shard = array_size(
        F.filter(lit(list(accumulate(free_capacities))), lambda end: end <= midpoint)
    )
    assigned = stage(
        with_offsets.withColumns(
            {"fills": col("shard").isNull(), "shard": coalesce("shard", fallback_shard)}
        )
    )
    slot_offset = count_if(~col("fills")) - F.min(when(col("fills"), col("place")))
    slot_offsets = broadcast(assigned.groupBy("shard").agg(slot_offset.alias("shift")))
    slot = when(col("fills"), col("place") + col("shift")).otherwise(col("place"))
    return assigned.join(slot_offsets, "shard").withColumn("slot", slot)


def _get_shard_loads(rows: DataFrame, num_shards: int) -> list[int]:
    loads = dict(rows.groupBy("shard").sum("weight").collect())
    return [loads.get(shard, 0) for shard in range(num_shards)]
