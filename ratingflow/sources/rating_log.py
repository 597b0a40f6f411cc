"""The rating log, the table shared by cleaning, ingestion and training."""

import hashlib
import json
import math
from collections.abc import Iterable

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, xxhash64
from pyspark.sql.types import StructType

from ratingflow.operators.skew import filter_by_keys
from ratingflow.sources.files import DATA_FILE_GLOB
from ratingflow.sources.plain_folder import PlainFolder
from ratingflow.sources.store import (
    CommitMetadata,
    StagedPart,
    empty_table,
    select_compaction_candidates,
)
from ratingflow.sources.tables import RATINGS

TARGET_FILE_BYTES = 256 * 1024 * 1024

# Streaming jobs trigger compaction once there are this many small appended files.
MAX_SMALL_FILES = 32

# File name prefixes. Files written by external tools are treated as imported.
_IMPORTED, _APPENDED = "imported", "appended"

_ORIGIN = ["source", "source_id"]
_STORED = (
    StructType([*RATINGS.schema])
    .add("source", "string")
    .add("source_id", "long")
    .add("version", "long")
)


def ratings_from_rows(
    spark: SparkSession, rows: Iterable[tuple[int, int, float]]
) -> DataFrame:
    """Plain ``(user_id, recipe_id, rating)`` values as a table in the log's schema."""
    return spark.createDataFrame(
        [(user_id, recipe_id, float(rating)) for user_id, recipe_id, rating in rows],
        RATINGS.schema,
    )


def read_ratings(spark: SparkSession, path: str) -> DataFrame:
    """Read ratings from a rating log or any other Parquet file or directory."""
    return RatingLog(spark, path, create=True).read()


class RatingLog(PlainFolder):
    """A bag of ``(user_id, recipe_id, rating)`` rows, kept as an ordinary folder of Parquet files.

    Imported and appended ratings lie in different files, so an import can be redone on its own. Beside each
    rating the log notes the request or submission behind it, to never take one twice, and the commit that added it.
    """

    def __init__(self, spark: SparkSession, path: str, create: bool = False) -> None:
        """Open the log at ``path``. It must exist unless ``create`` is set, so a typo cannot create a new log."""
        super().__init__(spark, path)
        self._spark = spark
        if not (create or self.root.holds(DATA_FILE_GLOB)):
            raise FileNotFoundError(f"{path} is not a folder that holds a rating log")

    def read(self) -> DataFrame:
        return RATINGS.conform(
            self._spark.read.schema(RATINGS.schema).parquet(self.root.uri)
        )

    def read_with_source(self) -> DataFrame:
        """Read all ratings with their ``source``: import, starter or review."""
        stored_ratings = self._spark.read.schema(_STORED).parquet(self.root.uri)
        return RATINGS.conform(stored_ratings, "source").fillna({"source": "import"})

    def appended(self, after_version: int = 0) -> DataFrame:
        """Return the ratings appended after ``after_version``, with ``source`` and ``source_id`` as leading columns."""
        stored_ratings = self._scan(self.root.names(f"{_APPENDED}-*"))
        return stored_ratings.filter(col("version") > after_version).select(
            *_ORIGIN, *RATINGS.schema.names
        )

    def overwrite(
        self, ratings: DataFrame, marks: CommitMetadata | None = None
    ) -> None:
        """Overwrite the entire log, including appended ratings."""
        self.change(
            self._stage(_with_source(ratings, "import")).folder,
            _IMPORTED,
            self.root.file_sizes(),
            marks,
        )

    def replace_import(self, ratings: DataFrame) -> None:
        """Replace the imported ratings and leave the appended ones untouched."""
        self.change(
            self._stage(_with_source(ratings, "import")).folder,
            _IMPORTED,
            self._files(_IMPORTED),
        )

    def append(
        self,
        ratings: DataFrame,
        source: str = "review",
        marks: CommitMetadata | None = None,
    ) -> None:
        """Append ratings that have no source ID. Existing ratings for the same user and recipe are kept."""
        self.change(
            self._stage(_with_source(ratings, source)).folder, _APPENDED, marks=marks
        )

    def append_once(self, ratings: DataFrame) -> None:
        """Append ratings idempotently, skipping those whose ``(source, source_id)`` is already in the log."""
        if self.root.holds(f"{_APPENDED}-*"):
            existing_keys = filter_by_keys(
                self.appended().select(*_ORIGIN), ratings, "source_id"
            )
            ratings = ratings.join(existing_keys, _ORIGIN, "left_anti")
        staged_part = self._stage(ratings)
        if staged_part.rows.isEmpty():
            staged_part.folder.remove()
        else:
            self.change(staged_part.folder, _APPENDED)

    def compact(self, target_bytes: int = TARGET_FILE_BYTES) -> None:
        """Compact small files into files of about ``target_bytes`` without a shuffle. Large files are not rewritten."""
        for kind in (_IMPORTED, _APPENDED):
            self._merge(kind, self._files(kind, under=target_bytes / 2), target_bytes)

    def limit_small_files(self) -> None:
        """Incrementally compact small appended files if there are too many. Cost scales with recent appends."""
        small_files = self._files(_APPENDED, under=TARGET_FILE_BYTES / 2)
        if len(small_files) >= MAX_SMALL_FILES:
            self._merge(
                _APPENDED,
                {
                    name: small_files[name]
                    for name in select_compaction_candidates(small_files)
                },
                TARGET_FILE_BYTES,
            )

    def fingerprint(self, appends: bool = True) -> str:
        """Hash file names and sizes to detect possible data changes. Skip appended files if ``appends`` is false."""
        file_sizes = self.root.file_sizes() if appends else self._files(_IMPORTED)
        return hashlib.sha256(
            json.dumps(file_sizes, sort_keys=True).encode()
        ).hexdigest()

    def _files(self, kind: str, under: float = math.inf) -> dict[str, int]:
        file_sizes = self.root.file_sizes().items()
        is_appended = kind == _APPENDED
        return {
            name: size
            for name, size in file_sizes
            if name.startswith(f"{_APPENDED}-") == is_appended and size < under
        }

    def _scan(self, names: Iterable[str]) -> DataFrame:
        paths = [f"{self.root.uri}/{name}" for name in names]
        return (
            self._spark.read.schema(_STORED).parquet(*paths)
            if paths
            else empty_table(self._spark, _STORED)
        )

    def _stage(self, ratings: DataFrame) -> StagedPart:
        if self.root.holds("*=*"):
            raise ValueError(
                f"{self.root.uri} has partition folders, beside which readers would miss new files"
            )
        versioned_ratings = ratings.withColumn("version", lit(self.store.version + 1))
        return self.store.stage(
            versioned_ratings.select(
                *(col(field.name).cast(field.dataType) for field in _STORED)
            )
        )

    def _merge(self, kind: str, file_sizes: dict[str, int], target_bytes: int) -> None:
        """Compact the given files, committing only if the output's row count and checksum match the input's."""
        file_count = math.ceil(sum(file_sizes.values()) / target_bytes)
        if file_count < len(file_sizes):
            rows = self._scan(file_sizes)
            compacted_part = self.store.stage(rows.coalesce(file_count))
            if _checksum(compacted_part.rows) != _checksum(rows):
                raise RuntimeError(
                    f"Compacting {self.root.uri} changed its rows; the old files stay."
                )
            self.change(compacted_part.folder, kind, retire=file_sizes)


def _with_source(ratings: DataFrame, source: str) -> DataFrame:
    return ratings.withColumns({"source": lit(source), "source_id": lit(None)})


def _checksum(rows: DataFrame) -> Row:
    """Return the row count and an order-independent checksum of the rows."""
    return rows.agg(
        count("*"), F.sum(xxhash64(*rows.columns).cast("decimal(38,0)"))
    ).first()
