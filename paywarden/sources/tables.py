"""Parquet tables with atomic writes.

Spark's overwrite mode deletes the old files before writing the new ones, and a retried append
duplicates its rows. Here every write goes to a new folder under ``data/`` and becomes visible only
once its empty commit marker exists under ``_commits/``. Nothing is deleted, so a query that started
before a replace can still finish. Concurrent appends are safe, but a replace must be the only writer.

Streams commit indefinitely, so markers beyond the first ``PAGE_COMMITS`` are stored in numbered pages and
indexed by tag under ``_tags/``. A write lists only the first and last pages.
"""

import hashlib
import posixpath
import uuid
from collections.abc import Iterator, Mapping, Sequence
from typing import NamedTuple
from urllib.parse import quote, unquote

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, lit
from pyspark.sql.types import StructType

from paywarden.sources import files

PAGE_COMMITS = 500


class SupersededWriteError(RuntimeError):
    """Raised when a run is retried after another run has replaced its output."""


class Commit(NamedTuple):
    """A committed write. The fields, joined by dots, form its marker's file name."""

    sequence: str
    mode: str
    tag: str
    folder: str


def _hash_tag(tag: str | None) -> str:
    return "untagged" if tag is None else hashlib.sha256(tag.encode()).hexdigest()[:32]


def _commits(names: Sequence[str]) -> list[Commit]:
    return [Commit(*name.split(".", 3)) for name in names if "." in name]


class Table:
    """A Parquet table at ``path``. If ``schema`` is given, it reads as empty before the first write.

    Writes accept an optional ``tag``, such as a run ID, as an idempotency key. A write whose tag
    is already committed is skipped, which makes jobs safe to retry.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str | None = None):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = StructType.fromDDL(schema) if schema else None

    def exists(self) -> bool:
        return any(self._newest_first())

    def has(self, tag: str) -> bool:
        """Return whether a write with this tag has been committed."""
        return self._tagged(tag) is not None

    def written(self, tag: str) -> DataFrame:
        """Read the rows committed with this tag. Raises ``SupersededWriteError`` if they have since been replaced."""
        commit = self._tagged(tag)
        if commit not in self._live():
            raise SupersededWriteError(
                f"{self.path} no longer holds the rows of {tag}; start a new run"
            )
        return self.scan([self._folder(commit)])

    def live_folders(self) -> list[str]:
        """Return the current snapshot's data folders. A folder that no table lists is obsolete or uncommitted."""
        return [self._folder(commit) for commit in self._live()][::-1]

    def read(self) -> DataFrame:
        """Read the current snapshot. Later writes do not affect the returned DataFrame."""
        return self.scan(self.live_folders())

    def scan(self, folders: Sequence[str]) -> DataFrame:
        """Read the rows in the given data folders."""
        if self.schema is None:
            if not folders:
                raise FileNotFoundError(f"No table has been written at {self.path}")
            return self.spark.read.parquet(*folders)
        if not folders:
            return self._conform(self.spark.range(0).drop("id"))
        return self.spark.read.schema(self.schema).parquet(*folders)

    def append(self, df: DataFrame, tag: str | None = None) -> DataFrame:
        """Append ``df`` and return the stored rows."""
        return self._write(df, "append", tag)

    def replace(self, df: DataFrame, tag: str | None = None) -> DataFrame:
        """Overwrite the table with ``df``, which may be derived from the table itself, and return the stored rows."""
        return (
            self.written(tag) if self._tagged(tag) else self._write(df, "replace", tag)
        )

    def _write(self, df: DataFrame, mode: str, tag: str | None) -> DataFrame:
        commit = self._tagged(tag)
        if commit is None:
            folder = uuid.uuid4().hex
            self._conform(df).write.parquet(f"{self.path}/data/{folder}")
            commit = self._commit(folder, mode, tag)
        return self.scan([self._folder(commit)])

    def _commit(self, folder: str, mode: str, tag: str | None) -> Commit:
        """Commit the files in ``folder``, a path relative to ``data/``."""
        sequence = (
            next((int(commit.sequence) for commit in self._newest_first()), 0) + 1
        )
        commit = Commit(
            f"{sequence:012d}", mode, _hash_tag(tag), quote(folder, safe="")
        )
        if tag is not None and sequence >= PAGE_COMMITS:
            files.create_marker(
                self.spark, f"{self.path}/_tags/{commit.tag}/{'.'.join(commit)}"
            )
        files.create_marker(self.spark, self._marker(commit))
        return commit

    def _marker(self, commit: Commit) -> str:
        page = int(commit.sequence) // PAGE_COMMITS
        return posixpath.join(
            self.path, "_commits", f"page-{page:09d}" if page else "", ".".join(commit)
        )

    def _folder(self, commit: Commit) -> str:
        return f"{self.path}/data/{unquote(commit.folder)}"

    def _newest_first(self) -> Iterator[Commit]:
        names = files.list_names(self.spark, f"{self.path}/_commits")
        for page in reversed([name for name in names if name.startswith("page-")]):
            yield from reversed(
                _commits(files.list_names(self.spark, f"{self.path}/_commits/{page}"))
            )
        yield from reversed(_commits(names))

    def _live(self) -> Iterator[Commit]:
        for commit in self._newest_first():
            yield commit
            if commit.mode == "replace":
                return

    def _tagged(self, tag: str | None) -> Commit | None:
        """Find the commit for ``tag``. A ``_tags/`` entry is written first, so its commit marker must also exist."""
        if tag is None:
            return None
        first_page = _commits(files.list_names(self.spark, f"{self.path}/_commits"))
        indexed = _commits(
            files.list_names(self.spark, f"{self.path}/_tags/{_hash_tag(tag)}")
        )
        committed = [
            commit
            for commit in indexed
            if files.exists(self.spark, self._marker(commit))
        ]
        return next(
            (
                commit
                for commit in first_page + committed
                if commit.tag == _hash_tag(tag)
            ),
            None,
        )

    def _conform(self, df: DataFrame) -> DataFrame:
        """Conform ``df`` to the table schema, dropping extra columns and filling missing ones with null."""
        if self.schema is None:
            return df
        missing_cols = set(self.schema.names) - set(df.columns)
        return df.withColumns({name: lit(None) for name in missing_cols}).to(
            self.schema
        )


def write_partitioned_tables(
    df: DataFrame,
    target: Column,
    tables: Mapping[str, Table],
    mode: str,
    tag: str | None = None,
) -> None:
    """Append to or replace several tables in one pass over ``df``, routing each row to the table named by ``target``.

    Files are written under the first table, partitioned by target, and each table commits its own partition. The
    tables must have schemas that agree on shared columns and must be on the same file system.
    """
    pending_tables = {
        name: table for name, table in tables.items() if not table._tagged(tag)
    }
    if not pending_tables:
        return
    output_path = f"{next(iter(tables.values())).path}/data/{uuid.uuid4().hex}"
    column_types = {
        field.name: field.dataType
        for table in tables.values()
        for field in table.schema
    }
    cast_cols = (col(name).cast(data_type) for name, data_type in column_types.items())
    df.select(*cast_cols, target.alias("target")).write.partitionBy("target").parquet(
        output_path
    )
    for name, table in reversed(pending_tables.items()):
        if files.exists(table.spark, partition_path := f"{output_path}/target={name}"):
            table._commit(
                posixpath.relpath(partition_path, f"{table.path}/data"), mode, tag
            )
        else:
            table._write(table.scan([]), mode, tag)


class KeyedTable:
    """A merge-on-read table with one row per key, maintained by upserts.

    Each upsert writes only the changed rows as a new layer, and reads return the latest row per key.
    After ``max_layers`` upserts, the layers are compacted into one to keep reads fast.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        max_layers: int = 16,
    ):
        self._layers = Table(spark, path, f"{schema}, layer_no int")
        self.keys = list(keys)
        self.max_layers = max_layers

    def has(self, tag: str) -> bool:
        return self._layers.has(tag)

    def exists(self) -> bool:
        return self._layers.exists()

    def read(self) -> DataFrame:
        folders = self._layers.live_folders()
        if len(folders) <= 1:
            return self._layers.scan(folders).drop("layer_no")
        return self._overlay(
            self._layers.scan(folders[:1]), self._layers.scan(folders[1:])
        )

    def upsert(self, updates_df: DataFrame, tag: str | None = None) -> None:
        """Insert or update the rows in ``updates_df``, which must not contain duplicate keys."""
        num_layers = len(self._layers.live_folders())
        self._layers.append(updates_df.withColumn("layer_no", lit(num_layers)), tag)
        if num_layers >= self.max_layers:
            self._layers.replace(self.read())

    def _overlay(self, base_df: DataFrame, updates_df: DataFrame) -> DataFrame:
        """Merge updates into the base. Ranking only the updates avoids shuffling the base while they are small."""
        row_number = F.row_number().over(
            Window.partitionBy(*self.keys).orderBy(desc("layer_no"))
        )
        latest_df = (
            updates_df.withColumn("_age", row_number)
            .filter(col("_age") == 1)
            .drop("_age")
        )
        unchanged_df = base_df.join(
            updates_df,
            [base_df[key].eqNullSafe(updates_df[key]) for key in self.keys],
            "left_anti",
        )
        return unchanged_df.unionByName(latest_df).drop("layer_no")


def read_parquet_or_table(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read ``path`` as a ``Table`` if it has commits, otherwise as plain Parquet."""
    table = Table(spark, path, schema)
    return table.read() if table.exists() else spark.read.schema(schema).parquet(path)


def with_next_ids(
    df: DataFrame, log_df: DataFrame, order_by: Sequence[str]
) -> DataFrame:
    """Assign sequential IDs to a small batch of new log rows, continuing from the log's maximum ``id``."""
    max_id = log_df.agg(coalesce(F.max("id"), lit(0))).scalar()
    return df.withColumn("id", F.row_number().over(Window.orderBy(*order_by)) + max_id)
