"""Crash-safe partition overwrites using a staging folder.

Spark's built-in overwrite deletes a partition's folder and then renames the new one into place. A crash in between
loses the rows that should have been retained. Here the new partitions are first fully written next to the table,
followed by a manifest of what they replace. Only then are the old partitions deleted. The manifest's file name tells
the next run how far the change progressed; if there is no manifest, the table has not been modified.
"""

from __future__ import annotations

import json
import posixpath
import uuid
from collections.abc import Collection, Iterator
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import DataFrameWriter, SparkSession
from pyspark.sql.types import StructType

from reportsync import jvm

NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

_DRAFT = "draft.json"
_READY = "ready.json"
_CLEARED = "cleared.json"


@dataclass(frozen=True)
class StagedChange:
    """A staged overwrite of the ``replaced`` partitions. ``filled`` maps staged folder names to partition values."""

    spark: SparkSession
    folder: str
    schema: StructType
    replaced: list[str | None]
    filled: dict[str, str | None]

    @classmethod
    def write(
        cls,
        spark: SparkSession,
        staging_root: str,
        writer: DataFrameWriter,
        schema: StructType,
        partitions_to_clear: Collection,
    ) -> StagedChange:
        """Stage partitioned rows under ``staging_root``, to replace their partitions and ``partitions_to_clear``."""
        folder = f"{staging_root}/{uuid.uuid4().hex}"
        writer.parquet(f"{folder}/rows")
        staged_partitions = {
            name: parse_partition_value(name)
            for name in map(posixpath.basename, jvm.glob(spark, folder, "rows/*=*"))
        }
        change = cls(
            spark,
            folder,
            schema,
            list({*partitions_to_clear, *staged_partitions.values()}),
            staged_partitions,
        )
        manifest = {
            "schema": schema.jsonValue(),
            "replaced": change.replaced,
            "filled": staged_partitions,
        }
        jvm.write_bytes(spark, f"{folder}/{_DRAFT}", json.dumps(manifest).encode())
        return change

    @classmethod
    def unfinished(
        cls, spark: SparkSession, staging_root: str
    ) -> Iterator[StagedChange]:
        """Yield the changes that were committed but not fully applied."""
        manifest_paths = {
            posixpath.dirname(path): path
            for path in jvm.glob(spark, staging_root, f"*/{{{_READY},{_CLEARED}}}")
        }
        for folder, path in manifest_paths.items():
            manifest = json.loads(jvm.read_bytes(spark, path))
            yield cls(
                spark,
                folder,
                StructType.fromJson(manifest["schema"]),
                manifest["replaced"],
                manifest["filled"],
            )

    def commit(self) -> None:
        """Commit the change, so that it is applied either by this run or by the next run's recovery."""
        self._rename_note(_DRAFT, _READY)

    def is_cleared(self) -> bool:
        """Return whether the old partitions have been deleted, meaning any files now at their paths are new."""
        return jvm.exists(self.spark, f"{self.folder}/{_CLEARED}")

    def mark_cleared(self) -> None:
        self._rename_note(_READY, _CLEARED)

    def move_into(self, table_folder: str) -> None:
        """Move the remaining staged files into the table. Object store renames are per file and may be incomplete."""
        for name in self.filled:
            staged_dir = f"{self.folder}/rows/{name}"
            target_dir = f"{table_folder}/{name}"
            if not jvm.exists(self.spark, target_dir):
                jvm.rename(self.spark, staged_dir, target_dir)
                continue
            for path in jvm.glob(self.spark, staged_dir, "*.parquet"):
                if not jvm.exists(
                    self.spark,
                    target_path := f"{target_dir}/{posixpath.basename(path)}",
                ):
                    jvm.rename(self.spark, path, target_path)

    def mark_finished(self) -> None:
        """Mark a change from a previous run as finished. Its manifest is kept as a record of the recovery."""
        for name in (_READY, _CLEARED):
            if jvm.exists(self.spark, f"{self.folder}/{name}"):
                self._rename_note(name, f"finished-{name}")

    def _rename_note(self, old_name: str, new_name: str) -> None:
        jvm.rename(self.spark, f"{self.folder}/{old_name}", f"{self.folder}/{new_name}")


def parse_partition_value(folder_name: str) -> str | None:
    """Parse the value from a Hive-style partition folder name such as ``day=2024-04-05``."""
    value = folder_name.split("=", 1)[1]
    return None if value == NULL_PARTITION else unquote(value)
