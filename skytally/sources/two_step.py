"""Staged commits for updating a table with rows derived from that same table, without risking data loss."""

from __future__ import annotations

import logging
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import SparkSession

from skytally.sources import files
from skytally.sources.scratch import ScratchFolder

log = logging.getLogger(__name__)

_READY, _PUBLISHED = "_READY", "_PUBLISHED"


@dataclass(frozen=True)
class StagedCommit:
    """A commit that is fully written to a hidden staging folder inside the table and then published.

    A failure during staging leaves the table unchanged. After a failure during publishing,
    :meth:`finish_pending` publishes the staging folder again, so ``publish`` must be idempotent.
    """

    spark: SparkSession
    table_dir: str
    kind: str
    publish: Callable[[str], None]

    def run(self, prepare: Callable[[str], None]) -> None:
        staging_dir = ScratchFolder(self.spark, f"_{self.kind}", parent=self.table_dir)
        try:
            prepare(staging_dir.path)
        except Exception:
            staging_dir.remove()
            raise
        files.touch(self.spark, staging_dir / _READY)
        self._finish(staging_dir.path)
        staging_dir.remove()

    def pending(self) -> list[str]:
        """Return the folders of commits that were staged but not fully published."""
        names = (
            name
            for name in files.list_child_names(self.spark, self.table_dir)
            if name.startswith(f"_{self.kind}-")
        )
        staging_dirs = (f"{self.table_dir}/{name}" for name in names)
        return [
            staging_dir
            for staging_dir in staging_dirs
            if files.exists(self.spark, f"{staging_dir}/{_READY}")
        ]

    def finish_pending(self) -> None:
        for staging_dir in self.pending():
            self._finish(staging_dir)
            log.warning(
                "finished an interrupted %s; %s is no longer needed",
                self.kind,
                staging_dir,
            )

    def _finish(self, staging_dir: str) -> None:
        self.publish(staging_dir)
        files.move(self.spark, f"{staging_dir}/{_READY}", f"{staging_dir}/{_PUBLISHED}")
