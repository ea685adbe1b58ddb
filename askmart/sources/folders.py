"""Crash-safe commit protocol for table folders.

A write is first *staged* in a sibling folder, then *published* by renaming it into place. If a job
fails between renames, the next write completes them. Each table supports only a single writer.
"""

import json
import logging
from collections.abc import Mapping
from typing import Any, NamedTuple
from uuid import uuid4

from pyspark.sql import SparkSession

from askmart.sources.files import Storage

_log = logging.getLogger(__name__)

# Commit units (whole table, partitions or files), as globs relative to the table folder.
WHOLE, PARTITIONS, FILES = "", "/*=*", "/part-*"
_STATE_FILE = "/_state.json"


class TableWrite(NamedTuple):
    """Metadata for a staged or published write; the table folder stores the latest published one.

    Attributes:
        label: Progress marker, such as a load date or streaming batch ID.
        notes: Additional JSON-serializable state that a job needs to resume.
    """

    version: str = ""
    unit: str = WHOLE
    schema: str = ""
    detail: str | int | None = None
    label: str = ""
    notes: Mapping[str, Any] = {}


class TableFolder:
    """A folder containing only a table's current files.

    Superseded files are deleted if this instance wrote them. Files from earlier runs are archived
    instead; see ``superseded_folders``.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        parent, _, name = path.rpartition("/")
        self.work_folder = f"{parent}/_{name}"
        self._pending = f"{self.work_folder}/pending.json"
        self._storage = Storage(spark, path)
        self._own_writes: set[str] = set()
        self._own_units: set[str] = set()

    def state(self) -> TableWrite:
        """Return the latest published write, or an empty ``TableWrite`` if there is none."""
        for location in (self._pending, self.path + _STATE_FILE):
            if self._storage.exists(location):
                return TableWrite(**json.loads(self._storage.read_text(location)))
        return TableWrite()

    def exists(self) -> bool:
        """Return whether any write has been published."""
        return bool(self.state().version)

    def publish(self, write: TableWrite, label: str = "", **notes: Any) -> None:
        """Commit a staged write together with its label and notes."""
        if self.state().version not in self._own_writes:
            self._own_units.clear()
        record_path = self._folder(write, "record.json")
        commit_record = write._replace(label=label, notes=notes)
        self._storage.write_text(record_path, json.dumps(commit_record._asdict()))
        self._storage.move(record_path, self._pending)
        self.finish_publishing()
        _log.info("stored %s %s", self.path, label)

    def finish_publishing(self) -> None:
        """Complete the latest write's pending renames. Only the table's writer may call this."""
        if not self._storage.exists(self._pending):
            return
        write, storage = self.state(), self._storage
        staging_dir = self._folder(write, "new")
        archive_dir = self._folder(write, "old")
        staged_paths = {
            unit: staging_dir + unit
            for unit in storage.matching(staging_dir, write.unit)
        }
        superseded = []
        for unit, source in {**staged_paths, _STATE_FILE: self._pending}.items():
            if storage.exists(self.path + unit):
                storage.move(self.path + unit, archive_dir + unit)
                superseded.append(unit)
            storage.move(source, self.path + unit)

        if write.version in self._own_writes:
            owned_units = [
                unit for unit in superseded if self._own_units & {unit, WHOLE}
            ]
            for unit in owned_units:
                storage.remove_own(archive_dir + unit)
            if owned_units == superseded:
                storage.remove_own(self._folder(write))
            self._own_units.update(
                [_STATE_FILE] if FILES in write.unit else [_STATE_FILE, *staged_paths]
            )

    def superseded_folders(self) -> list[str]:
        """List superseded and abandoned write folders, for retention cleanup between jobs."""
        pending_dir = (
            self._folder(self.state()) if self._storage.exists(self._pending) else None
        )
        names = self._storage.matching(self.work_folder, "/write-*")
        folders = [self.work_folder + name for name in names]
        return [folder for folder in folders if folder != pending_dir]

    def _begin(
        self, unit: str, schema: str, granularity: str | int | None
    ) -> tuple[TableWrite, str]:
        """Start a write and return its metadata and staging folder."""
        write = TableWrite(uuid4().hex, unit, schema, granularity)
        self._own_writes.add(write.version)
        return write, self._folder(write, "new")

    def _locations(self, write: TableWrite) -> list[str]:
        """Return the data paths as of the latest write, even if some renames are still pending."""
        if not self._storage.exists(self._pending):
            return [self.path]
        roots = (self.path, self._folder(write, "new"))
        root_by_unit = {
            unit: root
            for root in roots
            for unit in self._storage.matching(root, write.unit)
        }
        return [root + unit for unit, root in root_by_unit.items()]

    def _folder(self, write: TableWrite, subpath: str = "") -> str:
        return f"{self.work_folder}/write-{write.version}/{subpath}".rstrip("/")
