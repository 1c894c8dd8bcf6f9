"""Parquet tables that are updated by staging writes and committing them atomically.

Spark cannot overwrite a Parquet directory that it is reading, nor update two directories
atomically. So every write goes to a new directory, and a small catalog file lists the directories
that make up each table. A commit adds the next catalog version, which updates any number of
tables together::

    <location>/_catalog/000000000042.json
    <location>/<table>/write=<id>/<partition column>=<value>/part-*.parquet

Updates are merge-on-read: a row's new state is appended and its key is recorded in the tombstone
table ``<table>_retired``, which reads anti-join against until the table is compacted. Files are
never deleted, so a DataFrame stays valid while later loads run, and a failed job leaves only
unreferenced directories behind.
"""

import json
import threading
from bisect import bisect_left
from collections.abc import Callable, Collection, Mapping
from dataclasses import dataclass, replace
from datetime import datetime
from functools import partial
from uuid import uuid4

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr, lit

from starloom.operators.checks import with_defaults
from starloom.operators.joins import KeyBitmap, KeyFilter, lookup
from starloom.session import run_concurrently
from starloom.sources.folders import HadoopDirectory
from starloom.sources.scratch import COMPACT_PARQUET_OPTIONS, Scratch
from starloom.sources.tables import Field, Table, fields


class ConcurrentWriteError(RuntimeError):
    """Raised when another writer has committed since this store was opened."""


def _parse_partition_value(folder: str) -> str:
    return folder.partition("/")[2].partition("=")[2]


def _catalog_path(version: int) -> str:
    return f"_catalog/{version:012d}.json"


def _tombstone_table(table: Table) -> Table:
    """Return the table of tombstones, which mask matching rows written before ``retired_at``."""
    key_columns = (table.key, table.subkey, table.partition)
    key_fields = [field for field in table.fields if field.name in key_columns]
    tombstone_fields = (*key_fields, Field("retired_at", "string"))
    name = f"{table.name}_retired"
    return Table(
        name, tombstone_fields, partition=table.partition, gathered=table.gathered
    )


@dataclass(frozen=True)
class Draft:
    """A staged write: a table's uncommitted ``folders`` and the partitions they overwrite.

    ``last_key`` is the table's maximum surrogate key after the commit and ``notes`` is
    writer-defined metadata; None leaves either unchanged. ``retired`` holds the staged tombstones
    for individually replaced rows.
    """

    table: Table
    folders: tuple[str, ...] = ()
    replaces: frozenset[str] = frozenset()
    last_key: int | None = None
    notes: Mapping[str, int] | None = None
    retired: "Draft | None" = None

    @property
    def changes_rows(self) -> bool:
        return bool(
            self.folders or self.replaces or self.retired and self.retired.folders
        )


class TableStore:
    """A snapshot of the tables under one location, taken on open and advanced by its own commits."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self._root = HadoopDirectory(spark, location)
        self._publishing = threading.Lock()
        self._version = self._newest_version()
        self._tables = {}
        if self._version:
            self._tables = json.loads(
                self._root.read_text(_catalog_path(self._version))
            )["tables"]

    @classmethod
    def temporary(cls, spark: SparkSession) -> "TableStore":
        """Create an empty store in scratch space that lasts as long as the Spark application."""
        return cls(spark, Scratch(spark).location)

    @property
    def location(self) -> str:
        return self._root.location

    def exists(self, table: Table) -> bool:
        return table.name in self._tables

    def table(self, name: str) -> Table:
        """Load a table's schema and layout from the catalog, for readers without its definition."""
        entry = self._tables[name]
        layout = {attr: entry.get(attr) for attr in ("key", "subkey", "partition")}
        return Table(name, fields(**entry["columns"]), **layout)

    def last_key(self, table: Table) -> int:
        """Return the maximum surrogate key written to the table, or 0 if none, without a scan."""
        return self._tables.get(table.name, {}).get("last_key", 0)

    def notes(self, table: Table) -> dict[str, int]:
        """Return the writer-defined metadata last committed with the table."""
        return self._tables.get(table.name, {}).get("notes", {})

    def partitions(self, table: Table) -> dict[str, list[str]]:
        """Return each partition's data and tombstone directories, oldest first. Changes add to them."""
        by_partition: dict[str, list[str]] = {}
        for folder in sorted(
            [*self._folders(table), *self._folders(_tombstone_table(table))]
        ):
            by_partition.setdefault(_parse_partition_value(folder), []).append(folder)
        return by_partition

    def read(
        self, table: Table, partitions: Collection[str] | None = None
    ) -> DataFrame:
        """Read the table, or only the given partitions. A table that was never written is empty."""
        return self._read(table, partitions, lambda df: df, sift=table.gathered)

    def read_near(
        self,
        table: Table,
        keys: KeyFilter,
        key: str,
        partitions: Collection[str] | None = None,
    ) -> DataFrame:
        """Read the rows whose ``key`` column passes the key filter.

        The filter is applied before any shuffle, to both data and tombstones. If the tombstones
        lack that column, they are pruned by the keys of the filtered rows instead.
        """

        def apply_key_filter(df: DataFrame) -> DataFrame:
            return keys.near(df, key) if key in df.columns else df

        if key not in table.columns:
            raise ValueError(f"{table.name} has no column {key}")
        prune_tombstones = key not in _tombstone_table(table).columns
        return self._read(
            table, partitions, apply_key_filter, sift=False, follow=prune_tombstones
        )

    def read_keys(self, table: Table, keys: DataFrame, key: str) -> DataFrame:
        """Read exactly the rows whose integer column ``key`` matches a value in ``keys``."""
        candidates_df = self.read_near(table, KeyFilter(keys, key), key)
        return lookup(candidates_df, keys.select(key).distinct(), key, "left_semi")

    def read_draft(self, draft: Draft) -> DataFrame:
        """Read the rows written by a draft."""
        return self._scan(draft.table, draft.folders)

    def read_beside(self, draft: Draft) -> DataFrame:
        """Read the table, excluding the rows written by a committed draft."""
        table = draft.table
        return self._read(
            table, None, lambda df: df, table.gathered, without=draft.folders
        )

    def write(
        self,
        table: Table,
        df: DataFrame,
        replaces: Collection[str] = (),
        as_spread: bool = False,
    ) -> Draft:
        """Stage rows that overwrite the partitions in ``replaces`` on commit.

        Rows in any other partition are appended. With ``as_spread``, the input is not
        repartitioned: each task writes the rows it holds, whichever partitions they belong to.
        """
        draft = self._write(table, df, as_spread, self._epoch())
        return replace(draft, replaces=frozenset(replaces))

    def revise(
        self, table: Table, df: DataFrame, retired: DataFrame, as_spread: bool = False
    ) -> Draft:
        """Stage rows to append, along with tombstones for the stored rows in ``retired``.

        ``retired`` only needs the key, subkey and partition columns.
        """
        epoch = self._epoch()
        tombstones_df = retired.withColumn("retired_at", lit(epoch))
        writes = (
            (table, df, as_spread),
            (_tombstone_table(table), tombstones_df, False),
        )
        draft, tombstone_draft = run_concurrently(
            self.spark, (partial(self._write, *args, epoch) for args in writes)
        )
        return replace(draft, retired=tombstone_draft)

    def rewrite(self, table: Table, df: DataFrame) -> Draft:
        """Stage rows that overwrite the whole table on commit."""
        return self.write(table, df, replaces=self.partitions(table))

    def emptied(self, table: Table) -> Draft:
        """Return a draft that creates the table, or truncates it if it exists."""
        return Draft(
            table, replaces=frozenset(self.partitions(table)), last_key=0, notes={}
        )

    def publish(self, *drafts: Draft) -> None:
        """Atomically commit ``drafts``, each of which must be for a different table."""
        with self._publishing:
            tables = dict(self._tables)
            version = self._version + 1
            for draft in drafts:
                tables[draft.table.name] = self._entry(draft)
                tombstone_draft = draft.retired or Draft(_tombstone_table(draft.table))
                if tombstone_draft.folders or self.exists(tombstone_draft.table):
                    tables[tombstone_draft.table.name] = self._entry(
                        replace(tombstone_draft, replaces=draft.replaces)
                    )
            catalog = json.dumps({"version": version, "tables": tables}, indent=1)
            try:
                self._root.create_text(_catalog_path(version), catalog)
            except FileExistsError as error:
                raise ConcurrentWriteError(
                    f"{self.location} changed during this job"
                ) from error
            self._version, self._tables = version, tables

    def append(self, table: Table, df: DataFrame, run_timestamp: datetime) -> None:
        """Append rows by column name. Missing columns take their defaults; unknown ones raise."""
        self.publish(self.write(table, with_defaults(df, table, run_timestamp)))

    def compact(self, table: Table) -> None:
        """Rewrite each partition that spans multiple directories, dropping tombstoned rows."""
        fragmented = [
            name for name, folders in self.partitions(table).items() if len(folders) > 1
        ]
        if fragmented:
            df = self.read(table, fragmented)
            shuffles_on_write = table.gathered or table.sort_by
            self.publish(
                self.write(
                    table, df if shuffles_on_write else df.hint("rebalance"), fragmented
                )
            )

    def obsolete_folders(self, table: Table) -> list[str]:
        """List the table's overwritten and uncommitted directories, for a retention job to delete."""
        pattern = f"write=*/{table.partition}=*" if table.partition else "write=*"
        obsolete = []
        for physical_table in (table, _tombstone_table(table)):
            live_paths = {
                f"{physical_table.name}/{folder}"
                for folder in self._folders(physical_table)
            }
            all_paths = self._root.find(f"{physical_table.name}/{pattern}")
            obsolete += [
                self._root.path(path) for path in all_paths if path not in live_paths
            ]
        return obsolete

    def _newest_version(self) -> int:
        """Find the latest version by exponential search. Versions have no gaps, so no listing is needed."""

        def is_missing(version: int) -> bool:
            return not self._root.holds(_catalog_path(version))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return bisect_left(
            range(1, upper_bound), True, lo=upper_bound // 2, key=is_missing
        )

    def _epoch(self) -> str:
        """Return the name prefix for new directories, which sorts after all committed prefixes."""
        return f"x{self._version:012d}"

    def _read(
        self,
        table: Table,
        partitions: Collection[str] | None,
        prefilter: Callable[[DataFrame], DataFrame],
        sift: bool,
        without: Collection[str] = (),
        follow: bool = False,
    ) -> DataFrame:
        """Read a table, anti-joining only directories older than a tombstone in their partition.

        With ``sift``, only rows whose key may be tombstoned enter the join, at the cost of a
        second scan. With ``follow``, only tombstones whose key may match one of the rows do.
        """
        tombstone_table = _tombstone_table(table)
        folders, tombstone_folders = (
            self._folders(t, partitions) for t in (table, tombstone_table)
        )
        folders = [folder for folder in folders if folder not in without]
        tombstone_epochs = {
            _parse_partition_value(folder): folder.partition("-")[0]
            for folder in tombstone_folders
        }
        older_folders = {
            folder
            for folder in folders
            if folder < tombstone_epochs.get(_parse_partition_value(folder), "")
        }
        unaffected_df = prefilter(
            self._scan(
                table, [folder for folder in folders if folder not in older_folders]
            )
        )
        if not older_folders:
            return unaffected_df
        tombstones_df = prefilter(self._scan(tombstone_table, tombstone_folders)).toDF(
            *(f"_{name}" for name in tombstone_table.columns)
        )
        join_condition = " AND ".join(
            f"{key} = _{key}" for key in tombstone_table.columns[:-1]
        )
        df = prefilter(self._scan(table, sorted(older_folders), "write"))
        has_integer_key = dict(df.dtypes)[table.key] in ("int", "bigint")
        if follow and has_integer_key:
            tombstones_df = KeyBitmap(df, table.key).near(
                tombstones_df, f"_{table.key}"
            )
        if sift and has_integer_key:
            bitmap = KeyBitmap(tombstones_df, f"_{table.key}")
            unaffected_df = unaffected_df.unionByName(
                bitmap.apart(df, table.key).drop("write")
            )
            df = bitmap.near(df, table.key)
        df = df.join(
            tombstones_df,
            expr(f"{join_condition} AND write < _retired_at"),
            "left_anti",
        )
        return df.drop("write").unionByName(unaffected_df)

    def _write(self, table: Table, df: DataFrame, as_spread: bool, epoch: str) -> Draft:
        df = df.selectExpr(*table.columns)
        if not as_spread:
            df = repartition_for_write(df, table)
        if table.sort_by:
            df = df.sortWithinPartitions(
                *filter(None, [table.partition]), *table.sort_by
            )
        observation = Observation()
        if table.surrogate:
            df = df.observe(
                observation, expr(f"coalesce(max({table.surrogate}), 0) AS last")
            )
        folder = f"{table.name}/write={epoch}-{uuid4().hex}"
        writer = df.write.options(**COMPACT_PARQUET_OPTIONS)
        writer.parquet(self._root.path(folder), partitionBy=table.partition)

        written_paths = (
            self._root.find(f"{folder}/{table.partition}=*")
            if table.partition
            else [folder]
        )
        folders = tuple(path.removeprefix(f"{table.name}/") for path in written_paths)
        last_key = (
            max(self.last_key(table), observation.get["last"])
            if table.surrogate
            else None
        )
        return Draft(table, folders, last_key=last_key)

    def _folders(
        self, table: Table, partitions: Collection[str] | None = None
    ) -> list[str]:
        folders = self._tables.get(table.name, {}).get("folders", [])
        return [
            name
            for name in folders
            if partitions is None or _parse_partition_value(name) in partitions
        ]

    def _entry(self, draft: Draft) -> dict:
        """Build the catalog entry that the table will have once ``draft`` is committed."""
        table = draft.table
        retained_folders = [
            name
            for name in self._folders(table)
            if _parse_partition_value(name) not in draft.replaces
        ]
        return {
            "columns": {field.name: field.type for field in table.fields},
            "key": table.key,
            "subkey": table.subkey,
            "partition": table.partition,
            "last_key": (
                self.last_key(table) if draft.last_key is None else draft.last_key
            ),
            "notes": self.notes(table) if draft.notes is None else dict(draft.notes),
            "folders": [*retained_folders, *draft.folders],
        }

    def _scan(
        self, table: Table, folders: Collection[str], *extra_columns: str
    ) -> DataFrame:
        if not folders:
            # Known to be empty at planning time, so an initial load's merge join is optimized away.
            null_columns = ", ".join(
                f"CAST(NULL AS {field.type}) {field.name}" for field in table.fields
            )
            return self.spark.sql(f"SELECT {null_columns} WHERE false")
        base_path = self._root.path(table.name)
        reader = self.spark.read.schema(table.ddl).option("basePath", base_path)
        df = reader.parquet(*(f"{base_path}/{folder}" for folder in folders))
        return df.selectExpr(*table.columns, *extra_columns)


def repartition_for_write(df: DataFrame, table: Table) -> DataFrame:
    """Repartition rows to produce evenly sized files, even when table partitions are skewed."""
    partition_columns = [table.partition] if table.partition else []
    if table.gathered:
        return df.hint("rebalance", *partition_columns)
    return (
        df.repartitionByRange(*partition_columns, *table.sort_by)
        if table.sort_by
        else df
    )
