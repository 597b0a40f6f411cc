"""Directories with crash-safe updates whose files remain directly readable by external tools.

New files are staged in a hidden location. A commit (see ``store``) records which files are added and removed before
any are renamed. If a job fails partway through the renames, they are completed when the directory is next opened.
Superseded files are moved to ``_retired``, which readers ignore, and are never deleted.
"""

from collections.abc import Collection

from pyspark.sql import SparkSession

from ratingflow.sources.files import DATA_FILE_GLOB, ManagedFolder
from ratingflow.sources.store import PARTS_DIR, CommitMetadata, Store

_LAST_CHANGE = "last_change"


class PlainFolder:
    def __init__(self, spark: SparkSession, path: str) -> None:
        self.store = Store(spark, path)
        self.root = self.store.root
        self._finish_renames()

    def change(
        self,
        staging_dir: ManagedFolder,
        prefix: str,
        retire: Collection[str] = (),
        marks: CommitMetadata | None = None,
    ) -> None:
        """Commit a staged part's files with ``prefix`` added to their names, replacing the files in ``retire``."""
        change = {"part": staging_dir.name, "prefix": prefix, "retire": list(retire)}
        self.store.commit(marks={_LAST_CHANGE: change, **(marks or {})})
        self._finish_renames()
        staging_dir.remove()

    def _finish_renames(self) -> None:
        if change := self.store.mark(_LAST_CHANGE):
            staging_dir = self.root / f"{PARTS_DIR}/{change['part']}"
            version = f"{self.store.version:010d}"
            if pending_files := staging_dir.names(DATA_FILE_GLOB):
                for name in change["retire"]:
                    (self.root / name).move_once(
                        self.root / f"_retired/{version}/{name}"
                    )
                for name in pending_files:
                    (staging_dir / name).move_once(
                        self.root / f"{change['prefix']}-{version}-{name}"
                    )
