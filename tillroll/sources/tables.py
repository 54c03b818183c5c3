"""Layer tables (bronze, silver, gold) stored as parquet under one warehouse folder.

Every write makes a new version in folders of its own and then commits it by one small
file that lists the version's folders. A write that fails leaves the table as it was, and
results that were read from an earlier version stay readable. Old versions are kept until
somebody deletes them; a run can remove those that it wrote itself. Tables are also views in the session catalog, ``layer.name``.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.schemas import RAW_SCHEMA


#: The data folders that this process has written.
_WRITTEN: set[str] = set()


def read_input(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """An input table ``name`` stored as ``folder/name.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def read_raw_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Typed raw invoice lines, conformed to the declared raw schema."""
    df = read_input(spark, folder, "invoice_lines")
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in RAW_SCHEMA.fields])


@dataclass
class Warehouse:
    """A folder holding one folder per layer table."""

    spark: SparkSession
    root: str

    def path(self, layer: str, name: str) -> str:
        return f"{self.root}/{layer}/{name}"

    def ensure_layer(self, layer: str) -> None:
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {layer} LOCATION '{self.root}/{layer}'")

    def replace(
        self,
        df: DataFrame,
        layer: str,
        name: str,
        *,
        partition_by: list[str] | None = None,
        sort_by: list[str] | None = None,
        range_by: list[str] | None = None,
        one_file: bool = False,
        check: Callable[[DataFrame], None] | None = None,
        tag: str = "data",
    ) -> DataFrame:
        """Replaces ``layer.name`` by ``df`` and returns the stored table.

        ``check`` gets the stored rows before they are committed and raises to refuse them.
        ``tag`` names the change, for :meth:`part`.

        ``range_by`` range-partitions the rows so files hold disjoint ascending ranges;
        ``sort_by`` orders rows within each file; ``partition_by`` writes one folder per
        value for partition pruning. ``one_file`` gathers a table that is small by
        nature (bounded by the calendar or a code list, not by the data) into one file
        after it has been computed in parallel.
        """
        self.ensure_layer(layer)
        out = df
        if one_file:
            out = out.repartition(1)
        if range_by:
            out = out.repartitionByRange(*[F.col(c).asc_nulls_first() for c in range_by])
        if sort_by:
            out = out.sortWithinPartitions(*[F.col(c).asc_nulls_first() for c in sort_by])
        folder = self._new_folder(layer, name, tag)
        writer = out.write.partitionBy(*partition_by) if partition_by else out.write
        writer.parquet(folder)
        if check:
            check(self.spark.read.parquet(folder))
        self._commit(layer, name, self._version(layer, name)[0], [folder])
        return self.read(layer, name)

    def append(
        self,
        df: DataFrame,
        layer: str,
        name: str,
        *,
        partition_by: list[str] | None = None,
        check: Callable[[DataFrame], None] | None = None,
        tag: str = "data",
    ) -> int:
        """Adds rows to ``layer.name`` as one commit and returns their number.

        It fails, and changes nothing, if another writer commits to the table meanwhile.
        ``partition_by`` must be that of the table; for ``check`` and ``tag`` see
        :meth:`replace`. Without rows there is no commit.
        """
        self.ensure_layer(layer)
        version, folders = self._version(layer, name)
        folder = self._new_folder(layer, name, tag)
        (df.write.partitionBy(*partition_by) if partition_by else df.write).parquet(folder)
        stored = self.spark.read.schema(df.schema).parquet(folder)
        if check:
            check(stored)
        added = stored.count()
        if added:
            self._commit(layer, name, version, [*folders, folder])
        return added

    def part(self, layer: str, name: str, tag: str) -> DataFrame | None:
        """The table's rows from the change named ``tag``, or none if it wasn't committed."""
        folders = [f for f in self.folders(layer, name) if f.rpartition("/")[2].startswith(f"{tag}-")]
        return self._read(folders) if folders else None

    def remove_old(self, layer: str, name: str) -> list[str]:
        """Removes the table's folders that its newest version doesn't have and this run wrote.

        Returns the other old folders: those of earlier runs, which are left for whoever
        keeps the warehouse. Results read from a removed folder can't be read again.
        """
        fs, table = self._files(self.path(layer, name))
        current = {f.rpartition("/")[2] for f in self.folders(layer, name)} | {"versions"}
        old = [f"{self.path(layer, name)}/{f.getPath().getName()}" for f in fs.listStatus(table) if f.getPath().getName() not in current]
        for folder in _WRITTEN.intersection(old):
            fs.delete(self._files(folder)[1], True)
            _WRITTEN.discard(folder)
        return [folder for folder in old if fs.exists(self._files(folder)[1])]

    def _new_folder(self, layer: str, name: str, tag: str) -> str:
        folder = f"{self.path(layer, name)}/{tag}-{uuid.uuid4().hex}"
        _WRITTEN.add(folder)
        return folder

    def _files(self, path: str):
        path = self.spark._jvm.org.apache.hadoop.fs.Path(path)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path

    def _version(self, layer: str, name: str) -> tuple[int, list[str]]:
        """The newest committed version and its folders; 0 and none before the first."""
        fs, commits = self._files(f"{self.path(layer, name)}/versions")
        numbers = [int(f.getPath().getName()) for f in fs.listStatus(commits) if f.getPath().getName().isdigit()] if fs.exists(commits) else []
        if not numbers:
            return 0, []
        listed = self.spark.read.text(f"{commits}/{max(numbers):010d}").orderBy("value").collect()
        return max(numbers), [f"{self.path(layer, name)}/{row[0]}" for row in listed]

    def _commit(self, layer: str, name: str, after: int, folders: list[str]) -> None:
        """Makes ``folders`` the version that follows ``after``, by one rename."""
        fs, target = self._files(f"{self.path(layer, name)}/versions/{after + 1:010d}")
        _, written = self._files(f"{self.path(layer, name)}/versions/new-{uuid.uuid4().hex}")
        stream = fs.create(written)
        stream.write("\n".join(f.rpartition("/")[2] for f in folders).encode())
        stream.close()
        if fs.exists(target) or not fs.rename(written, target):
            raise RuntimeError(f"another writer has changed {layer}.{name}; nothing was committed")
        rows = " UNION ALL ".join(f"SELECT * FROM parquet.`{folder}`" for folder in folders)
        self.spark.sql(f"CREATE OR REPLACE VIEW {layer}.{name} AS {rows}")

    def folders(self, layer: str, name: str) -> list[str]:
        """The folders that hold the table's rows."""
        return self._version(layer, name)[1]

    def read(self, layer: str, name: str) -> DataFrame:
        """The table's newest committed version; later commits don't change the result."""
        return self._read(self.folders(layer, name))

    def _read(self, folders: list[str]) -> DataFrame:
        fs, first = self._files(folders[0])
        if any("=" in f.getPath().getName() for f in fs.listStatus(first)):
            # Spark doesn't read several partitioned folders as one table
            return reduce(DataFrame.unionByName, [self.spark.read.parquet(folder) for folder in folders])
        return self.spark.read.parquet(*folders)

    def exists(self, layer: str, name: str) -> bool:
        return bool(self._version(layer, name)[0])
