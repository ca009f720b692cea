"""Read and write raw binary files from tasks, since Spark has no binary file sink."""

from __future__ import annotations

import posixpath
import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import lru_cache
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reportsync.jvm import qualified
from reportsync.shipping import ship_package

_BYTES_PER_TASK = 128 << 20
_BYTES_PER_BATCH = 16 << 20


@dataclass(frozen=True)
class RawFolder:
    """A folder on a shared file system, addressed by a fully qualified URI that is valid on every executor."""

    uri: str

    @classmethod
    def at(cls, spark: SparkSession, location: str) -> RawFolder:
        """Resolve ``location`` to a folder the same way Spark's readers and writers do."""
        ship_package(spark)
        return cls(qualified(spark, location))

    def locate(self, relative_path: str = "") -> tuple[fs.FileSystem, str]:
        filesystem, root = _resolve_filesystem(self.uri)
        return filesystem, posixpath.join(root, relative_path)

    @contextmanager
    def create(self, relative_path: str) -> Iterator[pa.NativeFile]:
        """Write to a temporary file and rename it on success, so failed or retried tasks expose no partial file."""
        filesystem, path = self.locate(relative_path)
        parent = posixpath.dirname(path)
        filesystem.create_dir(parent)
        temp_path = posixpath.join(parent, f".{uuid.uuid4().hex}")
        with filesystem.open_output_stream(temp_path, compression=None) as stream:
            yield stream
        filesystem.move(temp_path, path)

    def write(self, relative_path: str, content: bytes) -> None:
        with self.create(relative_path) as stream:
            stream.write(content)

    def open(self, relative_path: str) -> pa.NativeFile:
        filesystem, path = self.locate(relative_path)
        return filesystem.open_input_file(path)

    def read(
        self, relative_path: str, offset: int = 0, length: int | None = None
    ) -> bytes:
        with self.open(relative_path) as stream:
            stream.seek(offset)
            return stream.read(length)


def with_content(byte_ranges: DataFrame, folder: RawFolder) -> DataFrame:
    """Read each byte range (``path``, ``offset``, ``length``) into ``content``, balancing the reads across tasks."""

    def read_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            contents, buffered_bytes = [], 0
            for rows_read, row in enumerate(
                batch.select(["path", "offset", "length"]).to_pylist(), start=1
            ):
                contents.append(folder.read(*row.values()))
                buffered_bytes += row["length"]
                if buffered_bytes >= _BYTES_PER_BATCH or rows_read == len(batch):
                    yield batch[rows_read - len(contents) : rows_read].append_column(
                        "content", pa.array(contents, pa.binary())
                    )
                    contents, buffered_bytes = [], 0

    total_bytes = byte_ranges.select(F.sum("length")).first()[0] or 0
    num_partitions = max(
        byte_ranges.sparkSession.sparkContext.defaultParallelism,
        total_bytes // _BYTES_PER_TASK,
    )
    return byte_ranges.repartition(num_partitions).mapInArrow(
        read_batches, f"{byte_ranges.schema.toNullable().toDDL()}, content binary"
    )


@lru_cache(maxsize=16)
def _resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(quote(re.sub(r"^s3[an]:", "s3:", uri), safe=":/@"))
