"""Read from and write to a SQL database over JDBC."""

import os
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass, field
from typing import Literal
from urllib.parse import urlsplit

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    encode,
    monotonically_increasing_id,
    octet_length,
    raise_error,
    spark_partition_id,
    when,
)

from paywarden.functions.features import is_eligible
from paywarden.schema import ELIGIBLE_TYPES, SCORING_INPUT_COLUMNS
from paywarden.session import is_local, scratch_folder

DATABASE_URL_KEY = "spark.paywarden.database.url"

ROWS_PER_ROUND_TRIP = 10_000
TEXT_LENGTH = 4_000


@dataclass(frozen=True)
class Database:
    """A JDBC database that supports ANSI double-quoted identifiers.

    ``properties`` holds JDBC connection properties such as the user. ``connections`` caps a job's
    concurrent connections so that a large cluster cannot overload the database.
    ``text_length`` is the maximum size of a string value in bytes; longer values fail the write.
    """

    spark: SparkSession
    url: str
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8
    text_length: int = TEXT_LENGTH

    def read(
        self,
        table: str | None = None,
        *,
        query: str | None = None,
        split_by: str | None = None,
    ) -> DataFrame:
        """Read a table, view or query result.

        If ``split_by`` names an integer column, the read is range-partitioned on it. The outer partitions
        are unbounded and the first includes nulls, so no row is dropped or duplicated.
        """
        if (table is None) == (query is None):
            raise ValueError("Give either a table or a query")
        relation = table or f"({query}) source_rows"
        if split_by is None:
            return self._scan(relation)
        bounds_query = f'(SELECT MIN("{split_by}") AS low_key, MAX("{split_by}") AS high_key FROM {relation}) bounds'
        lower, upper = self._scan(bounds_query).first()
        if lower is None:
            return self._scan(relation)
        return self._scan(
            relation,
            partitionColumn=split_by,
            lowerBound=lower,
            upperBound=upper,
            numPartitions=self.connections,
        )

    def write(
        self, df: DataFrame, table: str, mode: Literal["replace", "append"] = "replace"
    ) -> None:
        """Write ``df`` to a table, creating it if needed. An existing table keeps its definition.

        Tasks write to a staging table, which is copied to the target in a single transaction, so readers
        never see a partial load. Duplicates from task retries are removed. Deduplication requires rows
        with a unique key; without one, the load fails and is rolled back.
        """
        if mode not in ("replace", "append"):
            raise ValueError(f"Unknown mode {mode!r}")
        string_cols = [name for name, data_type in df.dtypes if data_type == "string"]
        varchar = f"VARCHAR({self.text_length})"
        create_options = (
            {
                "createTableColumnTypes": ", ".join(
                    f"{name} {varchar}" for name in string_cols
                )
            }
            if string_cols
            else {}
        )
        self._insert(df.limit(0), table, **create_options)

        staging_table = f"staging_{uuid.uuid4().hex[:20]}"
        columns = ", ".join(f'"{name}"' for name in df.columns)
        projection = ", ".join(
            f'CAST("{name}" AS {varchar})' if name in string_cols else f'"{name}"'
            for name in df.columns
        )
        numbered_df = df.withColumns(_row_numbers())
        self._insert(numbered_df.limit(0), staging_table)
        try:
            self._insert(
                numbered_df.withColumns(
                    {
                        name: _length_checked_text(name, self.text_length)
                        for name in string_cols
                    }
                ),
                staging_table,
            )
            staged_count, expected_count = self._staged_and_sent(staging_table)
            select = "SELECT" if staged_count == expected_count else "SELECT DISTINCT"
            with self._transaction() as statement:
                if mode == "replace":
                    statement.executeUpdate(f"TRUNCATE TABLE {table}")
                inserted_count = statement.executeLargeUpdate(
                    f"INSERT INTO {table} ({columns}) {select} {projection} FROM {staging_table}"
                )
                if inserted_count != expected_count:
                    raise RuntimeError(
                        f"{table} would get {inserted_count} rows in place of {expected_count}"
                    )
        finally:
            with self._transaction() as statement:
                statement.executeUpdate(f"DROP TABLE {staging_table}")

    def _staged_and_sent(self, staging_table: str) -> tuple[int, int]:
        """Return the staged and expected row counts. A retry inflates a task's count but not its maximum row number."""
        counts_query = f'SELECT COUNT(*) AS staged, MAX("_row_no") + 1 AS sent FROM {staging_table} GROUP BY "_task_no"'
        return (
            self.read(query=counts_query)
            .agg(F.sum("staged"), F.sum("sent"))
            .fillna(0)
            .first()
        )

    def _scan(self, relation: str, **options) -> DataFrame:
        reader = self.spark.read.options(fetchsize=ROWS_PER_ROUND_TRIP, **options)
        return reader.jdbc(self.url, relation, properties=dict(self.properties))

    def _insert(self, df: DataFrame, table: str, **options) -> None:
        writer = df.write.options(
            batchsize=ROWS_PER_ROUND_TRIP, numPartitions=self.connections, **options
        )
        writer.jdbc(self.url, table, mode="append", properties=dict(self.properties))

    @contextmanager
    def _transaction(self) -> Iterator:
        java = self.spark._jvm.java
        properties = java.util.Properties()
        properties.update(self.properties)
        connection = java.sql.DriverManager.getConnection(self.url, properties)
        try:
            connection.setAutoCommit(False)
            yield connection.createStatement()
            connection.commit()
        finally:
            connection.rollback()
            connection.close()


def _row_numbers() -> dict[str, Column]:
    """Return partition ID and row number columns. The generated ID's lower 33 bits number a partition's rows."""
    return {
        "_task_no": spark_partition_id(),
        "_row_no": monotonically_increasing_id() % 2**33,
    }


def _length_checked_text(col_name: str, max_bytes: int) -> Column:
    """Return the column, raising an error for values over ``max_bytes``, which a SQL cast would silently truncate."""
    length_error = raise_error(f"A value of {col_name} has more than {max_bytes} bytes")
    return when(octet_length(col_name) > max_bytes, length_error).otherwise(
        col(col_name)
    )


def read_scoring_input(
    database: Database, table: str | None = None, *, query: str | None = None
) -> DataFrame:
    """Read the scoring input columns of transfers and cash-outs from a table, view or query in parallel."""
    eligible_df = database.read(table, query=query, split_by="tx_id").filter(
        is_eligible()
    )
    # The pushed-down filter may ignore case or trailing spaces in the database, so compare the bytes in Spark too.
    is_exact_match = encode("type", "UTF-8").isin(
        [tx_type.encode() for tx_type in ELIGIBLE_TYPES]
    )
    return eligible_df.filter(is_exact_match).select(*SCORING_INPUT_COLUMNS)


def session_database(spark: SparkSession) -> Database:
    """Return the configured database, falling back to a new embedded one."""
    return configured_database(spark) or embedded_database(spark)


def configured_database(spark: SparkSession) -> Database | None:
    """Return the database at ``spark.paywarden.database.url``, or None if that is unset."""
    url = spark.conf.get(DATABASE_URL_KEY, None)
    return Database(spark, url) if url else None


def embedded_database(spark: SparkSession) -> Database:
    """Create an empty embedded database using the Derby library bundled with Spark.

    It opens no port and is visible only to this process, so it supports local sessions only.
    """
    if not is_local(spark):
        raise RuntimeError(
            f"Set {DATABASE_URL_KEY} to the JDBC URL of a database that all executors can reach"
        )
    scratch_uri = urlsplit(scratch_folder(spark, "database"))
    storage = "directory" if scratch_uri.scheme in ("", "file") else "memory"
    spark._jvm.System.getProperties().putIfAbsent("derby.stream.error.file", os.devnull)
    return Database(spark, f"jdbc:derby:{storage}:{scratch_uri.path};create=true")
