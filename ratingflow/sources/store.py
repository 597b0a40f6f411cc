"""Output directories with atomic multi-table commits.

Overwriting a plain Parquet directory deletes the old rows before the new ones exist, and a failed
append leaves partial output. Here every write goes to a new Parquet directory, a *part*, and
becomes visible only once a numbered commit file references it::

    _parts/part-3f9c.../*.parquet
    _commits/0000000001.json

A commit can also include metadata (``marks``), such as the last completed stage or micro-batch ID.
It is committed atomically with the data, so a restarted job can safely resume from it.
"""

import copy
import json
from collections.abc import Collection, Mapping
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from ratingflow.sources.files import Location, ManagedFolder
from ratingflow.sources.scratch import write_and_read

CommitMetadata = Mapping[str, Any]

PARTS_DIR = "_parts"


class ConcurrentCommitError(RuntimeError):
    """Another job committed to the store first. Nothing was changed, so the job is safe to retry."""


@dataclass(frozen=True)
class StagedPart:
    """Rows that are written but not yet committed."""

    folder: ManagedFolder
    rows: DataFrame


Tables = Mapping[str, DataFrame | StagedPart]


def empty_table(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return an empty DataFrame that the optimizer can prune from joins and unions."""
    return (
        spark.range(1)
        .select(*[lit(None).cast(f.dataType).alias(f.name) for f in schema])
        .limit(0)
    )


class Store:
    """A directory of named tables. Reads see the snapshot taken on open plus this instance's own commits."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.root = Location(spark, path)
        self.version = self._latest_version()
        self._state: dict[str, dict] = {"tables": {}, "marks": {}}
        self._written: dict[str, ManagedFolder] = {}
        if self.version:
            self._state = json.loads(self._commit_file(self.version).read_text())

    def _commit_file(self, version: int) -> Location:
        return self.root / f"_commits/{version:010d}.json"

    def _latest_version(self) -> int:
        """Find the latest version by exponential search. Versions are contiguous, so no listing is needed."""
        version, step = 0, 1
        while step:
            if self._commit_file(version + step).exists():
                version, step = version + step, step * 2
            else:
                step //= 2
        return version

    def reopened(self) -> "Store":
        """Return a store at the latest version that shares this instance's record of written parts."""
        store = Store(self.spark, self.root.uri)
        store._written = self._written
        return store

    @property
    def tables(self) -> list[str]:
        return list(self._state["tables"])

    def parts(self, table_name: str) -> list[str]:
        """Return the paths of a table's active parts, relative to the store root."""
        return list(self._state["tables"].get(table_name, {}).get("parts", []))

    def mark(self, key: str, default: Any = None) -> Any:
        return self._state["marks"].get(key, default)

    def read(self, table_name: str, if_missing: StructType | None = None) -> DataFrame:
        """Read a table. If it is missing, return an empty DataFrame with schema ``if_missing``, or raise if unset."""
        if table_name in self.tables:
            return self.read_parts(table_name, self.parts(table_name))
        if if_missing is None:
            raise FileNotFoundError(
                f"{self.root.uri} has no table {table_name!r}; it has {self.tables}"
            )
        return empty_table(self.spark, if_missing)

    def read_parts(self, table_name: str, parts: Collection[str]) -> DataFrame:
        schema = StructType.fromJson(self._state["tables"][table_name]["schema"])
        return self.spark.read.schema(schema).parquet(
            *[f"{self.root.uri}/{part}" for part in parts]
        )

    def new_part(self) -> ManagedFolder:
        """Allocate an unused, hidden directory for a new part."""
        folder = ManagedFolder(self.spark, f"{self.root.uri}/{PARTS_DIR}", "part")
        self._written[f"{PARTS_DIR}/{folder.name}"] = folder
        return folder

    def stage(self, df: DataFrame) -> StagedPart:
        """Write ``df`` without publishing it, so it can be validated or reused before a commit."""
        folder = self.new_part()
        return StagedPart(folder, write_and_read(self.spark, df, folder.uri))

    def commit(
        self,
        *,
        append: Tables | None = None,
        replace: Tables | None = None,
        retire: Collection[str] = (),
        marks: CommitMetadata | None = None,
    ) -> None:
        """Atomically append to and replace tables, retire parts and update metadata. No files are deleted."""
        state = copy.deepcopy(self._state)
        state["marks"].update(marks or {})
        for table in state["tables"].values():
            table["parts"] = [part for part in table["parts"] if part not in retire]
        for name in replace or {}:
            state["tables"].pop(name, None)
        for name, data in (*(replace or {}).items(), *(append or {}).items()):
            part = data if isinstance(data, StagedPart) else self.stage(data)
            table = state["tables"].setdefault(
                name, {"schema": part.rows.schema.jsonValue(), "parts": []}
            )
            expected_schema = StructType.fromJson(table["schema"]).simpleString()
            if part.rows.schema.simpleString() != expected_schema:
                raise ValueError(
                    f"Cannot append {part.rows.schema.simpleString()} to {name}: {expected_schema}"
                )
            table["parts"].append(f"{PARTS_DIR}/{part.folder.name}")
        try:
            self._commit_file(self.version + 1).create(json.dumps(state))
        except FileExistsError as error:
            raise ConcurrentCommitError(
                f"{self.root.uri} has changed since it was opened"
            ) from error
        self.version, self._state = self.version + 1, state

    def remove_own_unused_parts(self) -> None:
        """Delete unreferenced parts written by this instance. Parts from other writers are never deleted."""
        for part in self._written.keys() - {
            part for name in self.tables for part in self.parts(name)
        }:
            self._written.pop(part).remove()


def select_compaction_candidates(sizes: Mapping[str, int]) -> list[str]:
    """Select the smaller half of the parts or files, plus any that is no larger than the total selected so far.

    A large one is skipped until as much new data has accumulated, so each row is rewritten only O(log n) times.
    """
    names = sorted(sizes, key=sizes.get)
    candidates = names[: max(2, len(names) // 2)]
    for name in names[len(candidates) :]:
        if sizes[name] <= sum(map(sizes.get, candidates)):
            candidates.append(name)
    return candidates


def publish(
    df: DataFrame, path: str, table_name: str, marks: CommitMetadata | None = None
) -> DataFrame:
    """Overwrite one table in the store at ``path`` and return the committed table."""
    store = Store(df.sparkSession, path)
    store.commit(replace={table_name: df}, marks=marks)
    return store.read(table_name)
