"""Versioned Parquet tables with atomic multi-table commits.

Every change is written to a new folder, and a small numbered manifest lists the folders that make up each table.
A job that fails midway leaves the previous version intact, and an existing DataFrame keeps reading its snapshot as
newer versions are committed. Nothing is overwritten or deleted. A store supports only one writer at a time.
"""

import copy
import json
import uuid
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from docloom.functions.values import is_in_list
from docloom.session import get_bucket_count, cached, resolve_output_folder
from docloom.sources.files import Folder

MAX_PENDING_UPSERTS = 8
REWRITE_THRESHOLD = 0.1
_PARTITION = "partition"
_WRITE = "write"
_BUCKET = "bucket"


def _filter_by_key(
    stored_df: DataFrame, keys_df: DataFrame, key: Sequence[str], how: str
) -> DataFrame:
    """Filter ``stored_df`` with a null-safe ``semi`` or ``anti`` join against ``keys_df`` on ``key``."""
    return stored_df.join(
        keys_df, [stored_df[column].eqNullSafe(keys_df[column]) for column in key], how
    )


def _bucket_id(table: dict) -> Column:
    return F.pmod(F.xxhash64(*table["bucket_by"]), F.lit(table["buckets"])).cast("int")


class Version:
    """A snapshot of a store's tables. ``notes`` holds small metadata values committed with them."""

    def __init__(self, spark: SparkSession, path: str, number: int, manifest: dict):
        self.spark = spark
        self.path = path
        self.number = number
        self.manifest = manifest
        self.notes: dict = manifest.setdefault("notes", {})
        self._tables: dict = manifest.setdefault("tables", {})

    def has(self, name: str) -> bool:
        return name in self._tables

    def names(self) -> list[str]:
        return sorted(self._tables)

    def folders(self) -> set[str]:
        """Return the folders under ``data`` that this version references."""
        paths = (
            path
            for table in self._tables.values()
            for path in (*table["folders"], *table["upserts"])
        )
        return {path.split("/")[1] for path in paths}

    def read(self, name: str, near: DataFrame | None = None) -> DataFrame:
        """Read a table, optionally pruned to the buckets of ``near``, which must contain the bucketing columns."""
        table = self._table(name)
        buckets = None
        if near is not None and table.get("bucket_by"):
            buckets = [
                bucket
                for (bucket,) in near.select(_bucket_id(table)).distinct().collect()
            ]
        rows = self._scan(table, list(table["folders"]), buckets)
        if table["upserts"]:
            upserts_df = self._latest_upserts(table, buckets)
            rows = _filter_by_key(rows, upserts_df, table["key"], "anti").unionByName(
                upserts_df
            )
        return (
            rows.filter(f"NOT ({table['deleted']})") if table.get("deleted") else rows
        )

    def read_partition(self, name: str, partition_value: str) -> DataFrame:
        """Read the rows written with the given partition value."""
        table = self._table(name)
        return self._scan(
            table,
            [
                folder
                for folder, value in table["folders"].items()
                if value == partition_value
            ],
        )

    def _table(self, name: str) -> dict:
        if not self.has(name):
            raise LookupError(f"no table {name!r} in {self.path}")
        return self._tables[name]

    def _scan(
        self, table: dict, folders: Sequence[str], buckets: Sequence[int] | None = None
    ) -> DataFrame:
        schema = StructType.fromJson(table["schema"])
        paths = [f"{self.path}/{folder}" for folder in folders]
        if not (paths and table.get("bucket_by")):
            return self.spark.read.schema(schema).parquet(*paths)
        reader = self.spark.read.schema(
            schema.add(_WRITE, "string").add(_BUCKET, "integer")
        )
        rows = reader.option("basePath", f"{self.path}/data").parquet(*paths)
        return (
            rows if buckets is None else rows.filter(is_in_list(_BUCKET, buckets))
        ).drop(_WRITE, _BUCKET)

    def _latest_upserts(
        self, table: dict, buckets: Sequence[int] | None = None
    ) -> DataFrame:
        deltas = [self._scan(table, [folder], buckets) for folder in table["upserts"]]
        if len(deltas) == 1:
            return deltas[0]
        combined_df = reduce(
            DataFrame.union,
            (rows.withColumn("_layer", F.lit(i)) for i, rows in enumerate(deltas)),
        )
        row_number = F.row_number().over(
            Window.partitionBy(*table["key"]).orderBy(F.desc("_layer"))
        )
        return (
            combined_df.withColumn("_age", row_number)
            .filter("_age = 1")
            .drop("_layer", "_age")
        )


class Draft(Version):
    """An uncommitted version. It reads its own writes, which other readers cannot see until it is committed."""

    def create(
        self, name: str, schema: StructType, bucket_by: Sequence[str] = ()
    ) -> None:
        """Create an empty table, replacing any existing table with that name.

        With ``bucket_by``, files are partitioned by a hash of those columns so that reads can prune most of them.
        """
        self._tables[name] = {
            "schema": schema.jsonValue(),
            "folders": {},
            "upserts": [],
            "key": [],
        }
        if bucket_by:
            self._tables[name].update(
                bucket_by=list(bucket_by), buckets=get_bucket_count(self.spark)
            )

    def drop(self, name: str) -> None:
        self._tables.pop(name, None)

    def replace(
        self, name: str, rows: DataFrame, bucket_by: Sequence[str] = ()
    ) -> DataFrame:
        """Replace the table with ``rows`` and return the written rows."""
        self.create(name, rows.schema, bucket_by)
        return self.append(name, rows)

    def append(
        self, name: str, rows: DataFrame, partition: Column | None = None
    ) -> DataFrame:
        """Append ``rows``, creating the table if needed, and return the written rows.

        ``partition`` gives each row's partition value, as used by ``replace_partitions``.
        """
        table = self._table_for(name, rows)
        written = self._write(table, rows, partition)
        table["folders"].update(written)
        return self._scan(table, list(written))

    def replace_partitions(
        self, name: str, rows: DataFrame, partition: Column, clear: Iterable[str] = ()
    ) -> None:
        """Replace the partitions present in ``rows`` and truncate those in ``clear``, without rewriting the rest."""
        table = self._table_for(name, rows)
        written = self._write(table, rows, partition)
        replaced = {*written.values(), *clear}
        table["folders"] = {
            path: value
            for path, value in table["folders"].items()
            if value not in replaced
        } | written

    def upsert(
        self,
        name: str,
        rows: DataFrame,
        key: Sequence[str],
        bucket_by: Sequence[str] = (),
        deleted: str | None = None,
    ) -> DataFrame:
        """Upsert ``rows``, which must be unique by ``key``, and return the written rows.

        Only the given rows are written; they are merged with existing rows on read. Rows matching the ``deleted``
        predicate are tombstones for their keys. ``bucket_by`` must be a subset of the key and applies only to new tables.
        """
        table = self._table_for(name, rows, bucket_by)
        table.update(key=list(key), deleted=deleted)
        if not table["folders"]:
            return self.append(name, rows)
        written = list(self._write(table, rows))
        table["upserts"] += written
        if len(table["upserts"]) >= MAX_PENDING_UPSERTS:
            self._compact(name)
        return self._scan(table, written)

    def accumulate(
        self,
        name: str,
        rows: DataFrame,
        key: Sequence[str],
        aggregates: Sequence[Column],
        **options,
    ) -> DataFrame:
        """Merge each row with the stored row for its key using ``aggregates``, then upsert the result."""
        if not self.has(name):
            return self.upsert(name, rows, key, **options)
        with cached(rows):
            combined_df = _filter_by_key(
                self.read(name, near=rows), rows, key, "semi"
            ).unionByName(rows)
            return self.upsert(
                name, combined_df.groupBy(*key).agg(*aggregates), key, **options
            )

    def _compact(self, name: str) -> None:
        """Compact pending upserts to keep reads cheap.

        They are merged into one folder, or into the base table once they reach ``REWRITE_THRESHOLD`` of its size.
        """
        table = self._tables[name]
        root = Folder(self.spark, self.path)
        if sum(map(root.size, table["upserts"])) < REWRITE_THRESHOLD * sum(
            map(root.size, table["folders"])
        ):
            table["upserts"] = list(self._write(table, self._latest_upserts(table)))
        else:
            table.update(folders=self._write(table, self.read(name)), upserts=[])

    def _table_for(
        self, name: str, rows: DataFrame, bucket_by: Sequence[str] = ()
    ) -> dict:
        if not self.has(name):
            self.create(name, rows.schema, bucket_by)
        expected = StructType.fromJson(self._tables[name]["schema"])
        actual = rows.schema
        if {field.simpleString() for field in expected} != {
            field.simpleString() for field in actual
        }:
            raise ValueError(
                f"table {name!r} is {expected.simpleString()}, but the rows are {actual.simpleString()}"
            )
        return self._tables[name]

    def _write(
        self, table: dict, rows: DataFrame, partition: Column | None = None
    ) -> dict[str, str | None]:
        """Write ``rows`` to a new folder and return a mapping of created folders to partition values."""
        folder = f"data/{_WRITE}={uuid.uuid4().hex}"
        if table.get("bucket_by"):
            # Rebalancing minimizes the number of files per bucket and splits skewed buckets across tasks.
            rebalanced_df = rows.withColumn(_BUCKET, _bucket_id(table)).hint(
                "rebalance", _BUCKET
            )
            sorted_df = rebalanced_df.sortWithinPartitions(_BUCKET, *table["bucket_by"])
            sorted_df.write.partitionBy(_BUCKET).parquet(f"{self.path}/{folder}")
            return {folder: None}
        if partition is None:
            rows.write.parquet(f"{self.path}/{folder}")
            return {folder: None}
        rows.withColumn(_PARTITION, partition).write.partitionBy(_PARTITION).parquet(
            f"{self.path}/{folder}"
        )
        prefix = f"{_PARTITION}="
        partition_dirs = [
            name
            for name in Folder(self.spark, self.path).names(folder)
            if name.startswith(prefix)
        ]
        return {
            f"{folder}/{name}": unquote(name.removeprefix(prefix))
            for name in partition_dirs
        }


def _manifest_name(number: int) -> str:
    return f"{number:012d}.json"


class Store:
    """A folder of versioned tables. If no path is given, a new folder under the shared folder is used."""

    def __init__(self, spark: SparkSession, path: str | None = None):
        self.spark = spark
        self.path = resolve_output_folder(spark, path).rstrip("/")
        self._versions = Folder(spark, f"{self.path}/versions")
        self._newest = 0

    def current(self) -> Version:
        """Return the latest committed version, or an empty version if there is none."""
        if not self._newest:
            self._newest = max(
                (int(name.removesuffix(".json")) for name in self._versions.names()),
                default=0,
            )
        while self._versions.exists(_manifest_name(self._newest + 1)):
            self._newest += 1
        return self.version(self._newest)

    def version(self, number: int) -> Version:
        """Return the snapshot of the store after its first ``number`` commits."""
        manifest = (
            json.loads(self._versions.read_text(_manifest_name(number)))
            if number
            else {}
        )
        return Version(self.spark, self.path, number, manifest)

    def read(self, name: str) -> DataFrame:
        return self.current().read(name)

    @contextmanager
    def publish(self) -> Iterator[Draft]:
        """Yield a draft and commit its changes as one version. Nothing is committed if the block raises."""
        base = self.current()
        draft = Draft(
            self.spark, self.path, base.number + 1, copy.deepcopy(base.manifest)
        )
        yield draft
        if draft.manifest != base.manifest:
            self._versions.create_text(
                _manifest_name(draft.number), json.dumps(draft.manifest)
            )

    def save(self, name: str, rows: DataFrame) -> DataFrame:
        """Replace a table with ``rows``, commit, and return the stored rows."""
        with self.publish() as draft:
            return draft.replace(name, rows)

    def seed(
        self, name: str, rows: DataFrame, bucket_by: Sequence[str] = ()
    ) -> DataFrame:
        """Return the stored table, initializing it from ``rows`` if it does not exist."""
        with self.publish() as draft:
            return (
                draft.read(name)
                if draft.has(name)
                else draft.replace(name, rows, bucket_by)
            )

    def unused_folders(self, keep_versions: int = 1) -> list[str]:
        """List the data folders not referenced by the latest ``keep_versions`` versions.

        The store's owner may delete them while no job is running.
        """
        latest = self.current().number
        retained = (
            self.version(number).folders()
            for number in range(max(0, latest - keep_versions) + 1, latest + 1)
        )
        existing = set(Folder(self.spark, self.path).names("data"))
        return [
            f"{self.path}/data/{name}"
            for name in sorted(existing.difference(*retained))
        ]
