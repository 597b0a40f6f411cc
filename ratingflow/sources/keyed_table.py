"""Merge-on-read upserts whose cost scales with the size of the change rather than the table."""

from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from ratingflow.operators.skew import filter_by_keys
from ratingflow.sources.store import (
    CommitMetadata,
    StagedPart,
    Store,
    Tables,
    select_compaction_candidates,
)

MAX_PARTS = 16


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table with one row per key.

    Updates are appended as rows with the same schema and merged by key on read. ``merge`` maps
    each non-key column to a SQL aggregate, which must not depend on the order of the updates.
    """

    name: str
    keys: Sequence[str]
    merge: Mapping[str, str]

    def fold(self, rows: DataFrame) -> DataFrame:
        return rows.groupBy(*self.keys).agg(
            *[
                expr(f"{agg_expr} AS {column}")
                for column, agg_expr in self.merge.items()
            ]
        )

    def after(self, store: Store, updates: DataFrame, scope: str) -> DataFrame:
        """Preview the merged rows for the values of the ``scope`` column that appear in ``updates``."""
        existing_df = store.read(self.name, if_missing=updates.schema)
        return self.fold(
            filter_by_keys(existing_df, updates, scope).unionByName(updates)
        )


def upsert(
    store: Store,
    table_updates: Sequence[tuple[KeyedTable, DataFrame | StagedPart]],
    marks: CommitMetadata | None = None,
    append: Tables | None = None,
) -> None:
    """Atomically commit updates to keyed tables, along with any commit metadata and plain appends."""
    store.commit(
        append={
            **{table.name: updates for table, updates in table_updates},
            **(append or {}),
        },
        marks={
            **{f"keyed:{table.name}": asdict(table) for table, _ in table_updates},
            **(marks or {}),
        },
    )


def compact_parts(store: Store) -> None:
    """Compact the smaller parts of each table with at least ``MAX_PARTS`` parts, merging keyed tables by key.

    Superseded parts written by this ``store`` are only deleted by a later call, giving readers time to finish.
    """
    tables_to_compact = [
        name for name in store.tables if len(store.parts(name)) >= MAX_PARTS
    ]
    if tables_to_compact:
        store.remove_own_unused_parts()
    for name in tables_to_compact:
        parts = select_compaction_candidates(
            {
                part: sum((store.root / part).file_sizes().values())
                for part in store.parts(name)
            }
        )
        rows = store.read_parts(name, parts)
        if definition := store.mark(f"keyed:{name}"):
            merged_df = (
                KeyedTable(**definition)
                .fold(rows)
                .sortWithinPartitions(*definition["keys"])
            )
            compacted_df = merged_df.select(
                *(col(field.name).cast(field.dataType) for field in rows.schema)
            )
        else:
            compacted_df = rows.hint("rebalance")
        store.commit(append={name: compacted_df}, retire=parts)


def read_table(store: Store, name: str) -> DataFrame:
    """Read a table from the store. Tables written by ``upsert`` are merged to one row per key."""
    definition = store.mark(f"keyed:{name}")
    return (
        KeyedTable(**definition).fold(store.read(name))
        if definition
        else store.read(name)
    )
