import pytest
from pyspark.sql.functions import col, lit, raise_error, when

from paywarden.session import create_small_dataframe
from paywarden.sources import files, tables
from paywarden.sources.tables import (
    KeyedTable,
    SupersededWriteError,
    Table,
    read_parquet_or_table,
    write_partitioned_tables,
)
from tests.comparing import assert_same_rows


@pytest.fixture
def table(spark, tmp_path):
    return Table(spark, str(tmp_path / "table"), "id bigint, note string")


def ids(df):
    return sorted(row.id for row in df.collect())


def test_new_table_is_empty_with_declared_schema(spark, table):
    assert not table.exists() and table.read().isEmpty()
    assert table.read().dtypes == [("id", "bigint"), ("note", "string")]
    with pytest.raises(FileNotFoundError):
        Table(spark, table.path).read()


def test_replace_preserves_snapshot_for_existing_readers(spark, table):
    table.append(spark.range(2))
    table.append(spark.range(2, 3).withColumn("extra", lit(1)))
    snapshot_df = table.read()
    table.replace(snapshot_df.withColumn("id", col("id") + 10))
    table.append(spark.range(1))
    assert ids(snapshot_df) == [0, 1, 2]
    assert ids(table.read()) == [0, 10, 11, 12]


def test_tagged_append_is_idempotent(spark, table):
    table.append(spark.range(2), tag="scheduled__2025-03-01T00:00:00.5/a")
    assert (
        ids(table.append(spark.range(9), tag="scheduled__2025-03-01T00:00:00.5/a"))
        == ids(table.read())
        == [0, 1]
    )
    assert not table.has("another")


def test_failed_write_leaves_table_unchanged(spark, table):
    table.replace(spark.range(2))
    failing_df = spark.range(100, numPartitions=4).withColumn(
        "note", when(col("id") == 99, raise_error("broken"))
    )
    with pytest.raises(Exception, match="broken"):
        table.replace(failing_df, tag="second")
    assert ids(table.read()) == [0, 1] and not table.has("second")


def test_interruption_before_commit_leaves_table_unchanged(spark, table, monkeypatch):
    def raise_interrupted(*_):
        raise InterruptedError

    table.replace(spark.range(2))
    monkeypatch.setattr(files, "create_marker", raise_interrupted)
    with pytest.raises(InterruptedError):
        table.replace(spark.range(5))
    assert ids(table.read()) == [0, 1]


def test_upsert_keeps_latest_row_per_key_across_compaction(spark, tmp_path):
    schema = "name string, version int"
    keyed_table = KeyedTable(spark, str(tmp_path), schema, ["name"], max_layers=2)
    expected = {}
    for version, names in enumerate(
        [["a", None, "z"], ["a", "b"], [None], ["b"], [], ["a"]]
    ):
        keyed_table.upsert(
            create_small_dataframe(
                spark, [{"name": name, "version": version} for name in names], schema
            )
        )
        expected |= dict.fromkeys(names, version)
        assert_same_rows(keyed_table.read(), expected.items())
    assert len(Table(spark, str(tmp_path)).live_folders()) <= 2


def test_read_parquet_or_table_supports_both_formats(spark, table, tmp_path):
    table.append(spark.range(2))
    spark.range(3).write.parquet(str(tmp_path / "plain"))
    assert ids(read_parquet_or_table(spark, table.path, "id bigint")) == [0, 1]
    assert ids(read_parquet_or_table(spark, str(tmp_path / "plain"), "id bigint")) == [
        0,
        1,
        2,
    ]


def test_retry_of_superseded_write_raises(spark, table):
    table.replace(spark.range(1), tag="a")
    assert ids(table.replace(spark.range(9), tag="a")) == ids(table.written("a")) == [0]
    table.replace(spark.range(2), tag="b")
    with pytest.raises(SupersededWriteError):
        table.replace(spark.range(1), tag="a")
    assert ids(table.read()) == [0, 1]


def test_commit_log_pagination_limits_markers_listed_per_write(
    spark, table, monkeypatch
):
    monkeypatch.setattr(tables, "PAGE_COMMITS", 2)
    for index in range(9):
        (table.replace if index == 3 else table.append)(
            spark.range(index, index + 1, numPartitions=1), str(index)
        )
    assert (
        ids(table.append(spark.range(50), tag="6")) == [6]
        and table.has("0")
        and not table.has("9")
    )

    original_list_names = files.list_names
    listed_names = set()
    monkeypatch.setattr(
        files,
        "list_names",
        lambda *args: listed_names.update(names := original_list_names(*args)) or names,
    )
    table.append(spark.range(9, 10), tag="9")
    assert sum("." in name for name in listed_names) <= 3
    assert ids(table.read()) == list(range(3, 10))


def test_uncommitted_tag_is_ignored(spark, table, monkeypatch):
    def fail_on_commit(session, path):
        if "_commits" in path:
            raise InterruptedError
        original_create_marker(session, path)

    original_create_marker = files.create_marker
    monkeypatch.setattr(tables, "PAGE_COMMITS", 1)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(files, "create_marker", fail_on_commit)
        table.append(spark.range(5), tag="a")
    assert not table.has("a")
    assert ids(table.append(spark.range(2), tag="a")) == ids(table.read()) == [
        0,
        1,
    ] and table.has("a")


def test_partitioned_write_routes_rows_and_replace_truncates_table_with_no_input(
    spark, table, tmp_path
):
    target_tables = {
        "small": table,
        "large": Table(spark, str(tmp_path / "other"), "id bigint"),
    }
    partition_expr = when(col("id") < 2, "small").otherwise("large")
    for count, mode, tag, expected in [
        (4, "append", "first", [[0, 1], [2, 3]]),
        (9, "append", "first", [[0, 1], [2, 3]]),
        (3, "append", "second", [[0, 0, 1, 1], [2, 2, 3]]),
        (1, "append", None, [[0, 0, 0, 1, 1], [2, 2, 3]]),
        (1, "replace", None, [[0], []]),
    ]:
        write_partitioned_tables(
            spark.range(count).withColumn("note", lit("x")),
            partition_expr,
            target_tables,
            mode,
            tag,
        )
        assert [
            ids(target_table.read()) for target_table in target_tables.values()
        ] == expected
    assert target_tables["large"].read().columns == ["id"]
