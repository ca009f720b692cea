"""Table storage: partitioned Parquet tables registered in Spark's catalog under one root folder.

Parquet rows cannot be updated in place, so each change rewrites only the affected partitions.
New partitions are staged before the old ones are dropped, and a change interrupted after staging is recovered
the next time the table is used. Each table supports only one writer at a time.
"""

from __future__ import annotations

import copy
import hashlib
import json
import math
import threading
import uuid
from collections.abc import Callable, Collection, Sequence
from itertools import accumulate

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from reportsync import jvm
from reportsync.errors import InvalidRequest, SchemaMismatch
from reportsync.functions.cells import quoted
from reportsync.functions.literals import lookup, is_in_values, sql_string
from reportsync.operators.changes import require_columns, union_all
from reportsync.scratch import parquet_options
from reportsync.session import configure_codegen_limit
from reportsync.sources.staging import (
    NULL_PARTITION,
    StagedChange,
    parse_partition_value,
)

TARGET_FILE_BYTES = 128 * 1024 * 1024
# Lookups of up to this many ids are pushed down to the scan. More would match nearly every row group anyway.
MAX_PUSHDOWN_IDS = 10_000

_ADDED_COLUMN_METADATA = {"comment": "added later"}
# Prevent threads from creating the same table twice, or mistaking another's in-progress commit for an interrupted one.
_LOCKS = [threading.Lock() for _ in range(61)]


class Warehouse:
    """A database that stores each table in its own subfolder of ``folder``.

    A session without a metastore loses its catalog entries when it ends. Opening a table whose folder
    already exists re-registers it, so the folder alone persists the state between runs.

    A process that reads while another writes must pass ``recover=False``: it cannot distinguish an interrupted
    change from one in progress, so it must leave recovery to the writer.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        database: str | None = None,
        recover: bool = True,
    ):
        configure_codegen_limit(spark)
        self.spark = spark
        self.recover = recover
        self.watcher: Callable | None = None
        self.folder = jvm.qualified(spark, folder)
        self.database = (
            database
            or f"reportsync_{hashlib.sha256(self.folder.encode()).hexdigest()[:16]}"
        )
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {quoted(self.database)} LOCATION {sql_string(self.path('_new'))}"
        )

    def watched_by(self, watcher: Callable) -> Warehouse:
        """Return a copy of this warehouse whose record tables pass each change to ``watcher`` before applying it."""
        watched = copy.copy(self)
        watched.watcher = watcher
        return watched

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}"

    def qualified(self, name: str) -> str:
        return f"{quoted(self.database)}.{quoted(name)}"

    def staging_area(self, name: str) -> str:
        return self.path(f"_staged/{name}")

    def stored_schema(self, name: str) -> StructType | None:
        """Return a table's schema from the catalog, falling back to its folder, or None if it does not exist."""
        if self.spark.catalog.tableExists(self.qualified(name)):
            return self.spark.table(self.qualified(name)).schema
        if not jvm.exists(self.spark, self.path(name)):
            return None
        if versions := jvm.glob(self.spark, self.path(f"_schemas/{name}"), "*.json"):
            return StructType.fromJson(
                json.loads(jvm.read_bytes(self.spark, max(versions)))
            )
        for change in StagedChange.unfinished(self.spark, self.staging_area(name)):
            return change.schema
        try:
            return self.spark.read.parquet(self.path(name)).schema
        except AnalysisException as error:
            if error.getCondition() == "UNABLE_TO_INFER_SCHEMA":
                return None
            raise

    def record_schema(self, name: str, schema: StructType) -> None:
        """Save a new schema version after adding columns, since it can no longer be inferred from one data file."""
        folder = self.path(f"_schemas/{name}")
        temp_path = f"{folder}/{uuid.uuid4().hex}"
        version = len(jvm.glob(self.spark, folder, "*.json")) + 1
        jvm.write_bytes(self.spark, temp_path, schema.json().encode())
        jvm.rename(self.spark, temp_path, f"{folder}/{version:06d}.json")

    def register(
        self, name: str, schema: StructType, partition_col: str, options: dict
    ) -> StructType:
        """Register a table in the catalog if needed and return its full schema, in catalog column order.

        ``schema`` may omit columns that were added later, so jobs written for an older schema keep working.
        """
        table = self.qualified(name)
        existing_schema = self.stored_schema(name)
        if existing_schema is not None:
            required_cols = {
                field.name
                for field in existing_schema
                if field.metadata != _ADDED_COLUMN_METADATA
            }
            if not required_cols <= set(schema.names) <= set(existing_schema.names):
                raise SchemaMismatch(
                    f"{name} has the columns {existing_schema.names}, not {schema.names}"
                )
            if self.spark.catalog.tableExists(table):
                return existing_schema
            schema = StructType(
                [
                    schema[partition_col] if field.name == partition_col else field
                    for field in existing_schema
                ]
            )
        options_sql = ", ".join(
            f"{sql_string(key)} {sql_string(value)}" for key, value in options.items()
        )
        # Setting the location at creation would make the table external, and dropped partitions would stay on disk.
        self.spark.sql(
            f"CREATE TABLE {table} ({schema.toDDL()}) USING parquet "
            f"{options_sql and f'OPTIONS ({options_sql})'} PARTITIONED BY ({quoted(partition_col)})"
        )
        jvm.make_folder(self.spark, self.path(name))
        self.spark.sql(
            f"ALTER TABLE {table} SET LOCATION {sql_string(self.path(name))}"
        )
        if existing_schema is not None:
            self.spark.catalog.recoverPartitions(table)
        return StructType(sorted(schema, key=lambda field: field.name == partition_col))


class Table:
    """A warehouse table, created on first use.

    ``partition_col`` must have low cardinality, such as a date, since its values are held in memory as strings.
    Files are sorted by ``sort_by``, so scans can use Parquet statistics to skip other cinemas and labels.
    Set ``bulky`` for tables whose rows hold whole files or payloads. A string ``id_column`` gets a Bloom filter in
    every row group, which lets :meth:`find` skip row groups that contain none of the requested ids. ``unsearched``
    columns are written without statistics.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        name: str,
        schema: StructType | str,
        partition_col: str,
        sort_by: Sequence[Column | str] = (),
        bulky: bool = False,
        id_column: str | None = None,
        unsearched: Collection[str] = (),
    ):
        table_schema = (
            StructType.fromDDL(schema)
            if isinstance(schema, str)
            else schema.toNullable()
        )
        self.spark = warehouse.spark
        self.name = warehouse.qualified(name)
        self.partition = partition_col
        self.sort_by = sort_by
        self.id_column = id_column
        self._warehouse = warehouse
        self._short_name = name
        self._lock = _LOCKS[hash(warehouse.path(name)) % len(_LOCKS)]
        self._options = parquet_options(bulky, unsearched) | (
            _bloom_filter_options(id_column) if id_column else {}
        )
        with self._lock:
            self.schema = warehouse.register(
                name, table_schema, partition_col, self._options
            )

    def read(self, partitions: Collection | None = None) -> DataFrame:
        """Read the current contents of the table, optionally limited to ``partitions``."""
        self._finish_stopped_changes()
        self.spark.catalog.refreshTable(self.name)
        df = self.spark.table(self.name)
        return df if partitions is None else df.filter(self._among(partitions))

    def find(self, keys_df: DataFrame) -> DataFrame:
        """Return the rows that match ``keys_df``, using all of its columns as the join key."""
        df = self.read()
        if self.id_column in keys_df.columns:
            ids = [
                row[0]
                for row in keys_df.select(self.id_column)
                .dropna()
                .distinct()
                .take(MAX_PUSHDOWN_IDS + 1)
            ]
            if len(ids) <= MAX_PUSHDOWN_IDS:
                df = df.filter(is_in_values(quoted(self.id_column), ids, "string"))
        return self._matching(df, keys_df, "left_semi")

    def partitions(self) -> set[str | None]:
        """Return the partition values listed in the catalog."""
        self._finish_stopped_changes()
        return {
            parse_partition_value(row[0])
            for row in self.spark.sql(f"SHOW PARTITIONS {self.name}").collect()
        }

    def partitions_of(self, df: DataFrame) -> set[str | None]:
        """Return the distinct partition values in ``df``."""
        return {
            row[0] for row in df.select(self._partition_text()).distinct().collect()
        }

    def add_columns(self, columns_ddl: str) -> None:
        """Add columns, given as DDL, after the existing ones. No files are rewritten; old rows read them as null."""
        new_fields = [
            StructField(field.name, field.dataType, metadata=_ADDED_COLUMN_METADATA)
            for field in StructType.fromDDL(columns_ddl)
        ]
        *existing_fields, partition_field = self.schema
        self.spark.sql(
            f"ALTER TABLE {self.name} ADD COLUMNS ({StructType(new_fields).toDDL()})"
        )
        self.schema = StructType([*existing_fields, *new_fields, partition_field])
        self._warehouse.record_schema(self._short_name, self.schema)

    def append(self, df: DataFrame) -> None:
        """Append rows without deduplicating against existing data."""
        self._insert(self._balanced(df))

    def append_in_place(self, df: DataFrame) -> None:
        """Like :meth:`append` but without a shuffle, for large rows that span very few partitions."""
        self._insert(self._conformed(df))

    def overwrite_partition(self, value: object, df: DataFrame) -> None:
        """Atomically overwrite one partition with ``df``, without a shuffle."""
        self._write_over(
            self._conformed(df.withColumn(self.partition, F.lit(value))),
            [_to_optional_str(value)],
        )

    def overwrite_present(self, df: DataFrame) -> None:
        """Overwrite only the partitions present in ``df`` (dynamic partition overwrite)."""
        self._write_over(self._balanced(df))

    def overwrite_all(self, df: DataFrame) -> None:
        """Overwrite the entire table with ``df``."""
        self._write_over(self._balanced(df), self.partitions())

    def replace(
        self,
        partitions: Collection,
        keys_df: DataFrame,
        new_df: DataFrame | None = None,
        *,
        consent: Callable | None = None,
    ) -> None:
        """Delete the rows that match ``keys_df`` and insert ``new_df``, in a single rewrite of ``partitions``.

        Partitions that end up empty are dropped. A new row outside ``partitions`` would overwrite its whole
        partition, so it fails the write instead. ``consent`` is a pre-commit hook called once the new partitions
        are staged; if it raises, the table is left unchanged.
        """
        existing_partitions = self.partitions().intersection(
            map(_to_optional_str, partitions)
        )
        output_dfs = []
        if existing_partitions:
            retained_df = self._matching(
                self.read(existing_partitions), keys_df, "left_anti"
            )
            # Retained rows only need rebalancing if the join shuffled them.
            output_dfs.append(
                self._conformed(retained_df)
                if jvm.will_broadcast(keys_df)
                else self._balanced(retained_df)
            )
        if partitions and new_df is not None:
            partition_error = F.raise_error(
                f"a row lies outside the partitions of {self.name} that are being replaced"
            )
            validated_partition = F.when(
                self._among(partitions), F.col(self.partition)
            ).otherwise(partition_error)
            output_dfs.append(
                self._balanced(new_df).withColumn(self.partition, validated_partition)
            )
        if output_dfs:
            self._write_over(union_all(output_dfs), existing_partitions, consent)

    def file_sizes(self, partitions: Collection | None = None) -> DataFrame:
        """Return the number of data ``files`` and total ``bytes`` per partition, without reading data columns."""
        files_df = (
            self.read(partitions)
            .filter("_metadata.row_index = 0")
            .select(self.partition, "_metadata.file_size")
        )
        return files_df.groupBy(self.partition).agg(
            F.count("*").alias("files"), F.sum("file_size").alias("bytes")
        )

    def compact(
        self,
        partitions: Collection | None = None,
        target_bytes: int = TARGET_FILE_BYTES,
    ) -> set[str | None]:
        """Compact small files left by appends, optionally only in ``partitions``; return the partitions rewritten.

        A partition's target file count is its size divided by ``target_bytes``, rounded up. Partitions at or below
        that count are skipped. The rest are hashed evenly into that many sorted files, with one task per file.
        """
        if target_bytes < 1:
            raise InvalidRequest(
                f"files cannot have a target size of {target_bytes} bytes"
            )
        sizes = (
            self.file_sizes(partitions)
            .select(self._partition_text(), "files", "bytes")
            .collect()
        )
        # Schedule the largest first, since a large file started last would become a straggler task.
        sizes.sort(key=lambda size: size.bytes, reverse=True)
        target_file_counts = {
            value: max_files
            for value, num_files, size in sizes
            if num_files > (max_files := math.ceil(size / target_bytes))
        }
        if target_file_counts:
            # Output files are numbered consecutively across partitions, and each number maps to one task.
            file_ranges = zip(
                accumulate(target_file_counts.values(), initial=0),
                target_file_counts.values(),
            )
            ranges_by_partition = {
                value or NULL_PARTITION: file_range
                for value, file_range in zip(target_file_counts, file_ranges)
            }
            file_range = lookup(
                ranges_by_partition,
                F.coalesce(self._partition_text(), F.lit(NULL_PARTITION)),
                "array<int>",
            )
            hash_cols = [self.id_column] if self.id_column else self.schema.names
            file_no = file_range[0] + F.pmod(
                F.xxhash64(*map(quoted, hash_cols)), file_range[1]
            ).cast("int")
            self._write_over(
                self.read(target_file_counts).repartitionById(
                    sum(target_file_counts.values()), file_no
                )
            )
        return set(target_file_counts)

    def upsert(self, df: DataFrame, key_cols: Sequence[str]) -> set[str | None]:
        """Upsert ``df`` by ``key_cols`` within the partitions it covers, and return those partitions."""
        partitions = self.partitions_of(df)
        self.replace(partitions, df.select(*key_cols), df)
        return partitions

    def delete(self, keys_df: DataFrame) -> int:
        """Delete the rows that match ``keys_df`` and return their count. Only affected partitions are rewritten."""
        counts = dict(
            self.find(keys_df).groupBy(self._partition_text()).count().collect()
        )
        self.replace(counts.keys(), keys_df)
        return sum(counts.values())

    def drop(self, partitions: Collection) -> None:
        """Drop whole partitions, without reading or rewriting anything."""
        self._finish_stopped_changes()
        self._drop(partitions)

    def _matching(
        self, stored_df: DataFrame, keys_df: DataFrame, how: str
    ) -> DataFrame:
        """Join on all columns of ``keys_df``. Tables with skewed join keys override this."""
        return stored_df.join(keys_df, keys_df.columns, how)

    def _spec(self, value: object) -> str:
        return f"PARTITION ({quoted(self.partition)} = {sql_string(value)})"

    def _partition_text(self) -> Column:
        return F.col(self.partition).cast("string")

    def _among(self, partitions: Collection) -> Column:
        return is_in_values(
            quoted(self.partition),
            partitions,
            self.schema[self.partition].dataType.simpleString(),
        )

    def _drop(self, partitions: Collection) -> None:
        if partitions:
            self.spark.sql(
                f"ALTER TABLE {self.name} DROP IF EXISTS {', '.join(map(self._spec, partitions))}"
            )

    def _adopt(self, partitions: Collection) -> None:
        if partitions:
            self.spark.sql(
                f"ALTER TABLE {self.name} ADD IF NOT EXISTS {' '.join(map(self._spec, partitions))}"
            )

    def _insert(self, df: DataFrame) -> None:
        self._finish_stopped_changes()
        self._sorted(df).write.insertInto(self.name)

    def _write_over(
        self,
        df: DataFrame,
        partitions_to_drop: Collection = (),
        consent: Callable | None = None,
    ) -> None:
        """Atomically drop ``partitions_to_drop`` and overwrite the partitions present in ``df``."""
        self._finish_stopped_changes()
        writer = (
            self._sorted(df).write.options(**self._options).partitionBy(self.partition)
        )
        staging_area = self._warehouse.staging_area(self._short_name)
        change = StagedChange.write(
            self.spark, staging_area, writer, self.schema, partitions_to_drop
        )
        fs, change_path = jvm.hadoop_path(self.spark, change.folder)
        try:
            if consent:
                consent()
        except Exception:
            fs.delete(change_path, True)
            raise
        with self._lock:
            change.commit()
            self._install(change)
            fs.delete(change_path, True)

    def _finish_stopped_changes(self) -> None:
        if self._warehouse.recover:
            with self._lock:
                for change in StagedChange.unfinished(
                    self.spark, self._warehouse.staging_area(self._short_name)
                ):
                    self._install(change)
                    change.mark_finished()

    def _install(self, change: StagedChange) -> None:
        """Apply a staged change to the table. Every step is idempotent."""
        folder = self._warehouse.path(self._short_name)
        if not change.is_cleared():
            self._drop(change.replaced)
            # An interrupted write can leave orphaned files in a partition that is not registered in the catalog.
            orphaned_partitions = [
                value
                for name, value in change.filled.items()
                if jvm.exists(self.spark, f"{folder}/{name}")
            ]
            self._adopt(orphaned_partitions)
            self._drop(orphaned_partitions)
            change.mark_cleared()
        change.move_into(folder)
        self._adopt(change.filled.values())

    def _conformed(self, df: DataFrame) -> DataFrame:
        input_cols = set(df.columns)
        if missing_fields := [
            field
            for field in self.schema
            if field.metadata == _ADDED_COLUMN_METADATA and field.name not in input_cols
        ]:
            df = df.withColumns(
                {
                    field.name: F.lit(None).cast(field.dataType)
                    for field in missing_fields
                }
            )
        require_columns(df, self.schema.names, self.name)
        return df.to(self.schema)

    def _balanced(self, df: DataFrame) -> DataFrame:
        """Rebalance by the partition column to avoid small files. AQE splits large partitions across tasks."""
        return self._conformed(df).hint("rebalance", self.partition)

    def _sorted(self, df: DataFrame) -> DataFrame:
        return df.sortWithinPartitions(self.partition, *self.sort_by)


def _bloom_filter_options(column: str) -> dict[str, object]:
    """Return options that give each row group the smallest of ten Bloom filters with a 0.1% false positive rate."""
    return {
        "parquet.bloom.filter.adaptive.enabled": "true",
        f"parquet.bloom.filter.enabled#{column}": "true",
        f"parquet.bloom.filter.candidates.number#{column}": 10,
        f"parquet.bloom.filter.fpp#{column}": 0.001,
    }


def _to_optional_str(value: object) -> str | None:
    return None if value is None else str(value)
