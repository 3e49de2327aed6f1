"""Commit protocol for the two writes that a crash could corrupt: batch replays and rewrites.

Spark writes the rows to a staging directory, and renaming it into ``_pending`` commits them. Each
partition (a day directory, or all of an unpartitioned table) is then swapped into place. After a
crash the next writer completes the swap; until then, readers resolve each file's current location.
Replaced files are kept under ``_superseded``, and a commit marker under ``_commits`` lists the
affected time slots.
"""

import json
from collections.abc import Iterable, Mapping
from posixpath import basename, join
from threading import Lock
from typing import NamedTuple
from weakref import WeakValueDictionary

from carrylens.sources.folder import Folder

COMMITS_DIR = "_commits"

_locks: WeakValueDictionary[str, Lock] = WeakValueDictionary()


class TableChange(NamedTuple):
    """A commit manifest: replaced file names per written partition, and the affected time slots."""

    parts: dict[str, list[str]]
    slots: list[int]


class TableGuard:
    """Manages atomic commits and crash recovery for one table directory."""

    def __init__(self, folder: Folder) -> None:
        self.folder = folder
        self.lock = _locks.setdefault(folder.root, Lock())

    def pending(self) -> dict[str, TableChange]:
        """Return committed changes that are not fully applied, keyed by batch. Usually empty."""
        manifests = {
            path: self.folder.read_lines(path)
            for path in self.folder.find("_pending/*/change")
        }
        return {
            path.split("/")[1]: TableChange(*json.loads(*lines))
            for path, lines in manifests.items()
            if lines
        }

    def files(
        self, partition: str, pending: Mapping[str, TableChange]
    ) -> dict[str, str]:
        """Map file name to current path for the files in a partition once pending changes apply."""
        search_dirs, replaced = [partition], set()
        for batch, change in pending.items():
            search_dirs = [join("_pending", batch, "rows", partition), *search_dirs]
            search_dirs.append(join("_superseded", batch, partition))
            replaced.update(change.parts.get(partition, ()))
        files = (
            file
            for directory in search_dirs
            for file in self.folder.find(join(directory, "*.parquet"))
        )
        return {
            basename(file): file for file in files if basename(file) not in replaced
        }

    def commit(self, staging_dir: str, batch: str, change: TableChange) -> None:
        """Commit the ``rows`` subdirectory of a staging directory and apply the change."""
        self.folder.write_lines(f"{staging_dir}/change", [json.dumps(change)])
        self.folder.move(staging_dir, f"_pending/{batch}")
        self.finish()

    def finish(self) -> None:
        """Apply all pending changes. Every step is idempotent."""
        with self.lock:
            for batch, change in self.pending().items():
                for partition, replaced in change.parts.items():
                    self._swap(batch, partition, set(replaced))
                self.issue_receipt(batch, change.slots)
                self.folder.move(f"_pending/{batch}", f"_superseded/{batch}/_change")

    def issue_receipt(self, batch: str, slots: Iterable[int]) -> None:
        """Write the commit marker for a batch, listing the affected time slots."""
        with self.folder.scratch("_staging/") as staging_dir:
            self.folder.write_lines(
                f"{staging_dir}/receipt", map(str, sorted(set(slots)))
            )
            self.folder.move(f"{staging_dir}/receipt", f"{COMMITS_DIR}/{batch}")

    def _swap(self, batch: str, partition: str, replaced: set[str]) -> None:
        for old_path in [partition] if partition and replaced else sorted(replaced):
            self.folder.move(old_path, f"_superseded/{batch}/{old_path}")
        self.folder.merge(join("_pending", batch, "rows", partition), partition)
        if partition and replaced:
            # Restore files that were appended during the rewrite and archived with the partition.
            # A concurrent writer applying the same change may also have archived the new files.
            superseded_dir = f"_superseded/{batch}/{partition}"
            self.folder.merge(join(superseded_dir, basename(partition)), partition)
            for file in self.folder.find(f"{superseded_dir}/*.parquet"):
                if basename(file) not in replaced:
                    self.folder.move(file, join(partition, basename(file)))
