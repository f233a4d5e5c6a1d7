"""Read/write round-trip tests against the database embedded in the Spark process."""

from dataclasses import replace

import pytest

from paywarden.sources.database import (
    TEXT_LENGTH,
    Database,
    read_scoring_input,
    session_database,
)
from tests.building import at, transactions
from tests.comparing import assert_same_rows

EDGE_CASE_ROWS = [
    {
        "amount": "9999999999999999.99",
        "old_balance_orig": "-0.01",
        "ingested_at": at(1.234567891),
    },
    {"type": "TRANSFER ", "name_orig": "Ç-支店-😀", "name_dest": ""},
    {"type": None, "name_orig": None, "step": None, "new_balance_dest": None},
    {"type": "CASH_OUT", "name_dest": None, "name_orig": 'it\'s "quoted"  '},
    {"type": "transfer"},
    *[{}] * 30,
]


@pytest.fixture(scope="module")
def database(spark):
    return session_database(spark)


def list_table_names(database):
    return {
        row[0]
        for row in database.read(
            query="SELECT tablename FROM sys.systables WHERE tabletype = 'T'"
        ).collect()
    }


def test_write_round_trips_all_values_and_is_idempotent(spark, database):
    df = transactions(spark, EDGE_CASE_ROWS)
    database.write(df, "twice")
    database.write(df, "twice")
    stored_df = database.read("twice", split_by="tx_id")
    assert stored_df.dtypes == df.dtypes
    assert_same_rows(stored_df, df)


def test_append_preserves_existing_and_duplicate_rows(spark, database):
    df = transactions(spark, [{}, {}]).drop("tx_id")
    database.write(df, "appended", "append")
    database.write(df, "appended", "append")
    assert_same_rows(database.read("appended"), df.unionByName(df))


def test_task_retries_do_not_duplicate_rows(spark, database, monkeypatch):
    original_insert = Database._insert

    def insert_twice(*args, **kwargs):
        original_insert(*args, **kwargs)
        original_insert(*args, **kwargs)

    monkeypatch.setattr(Database, "_insert", insert_twice)
    df = transactions(spark, [{}, {}])
    database.write(df, "retried")
    with pytest.raises(RuntimeError, match="1 rows in place of 2"):
        database.write(df.drop("tx_id"), "retried")
    assert_same_rows(database.read("retried"), df)


def test_overwrite_preserves_table_schema(spark, database):
    df = transactions(spark, [{}])
    database.write(df, "defined")
    database.write(df.select("amount", "tx_id"), "defined")
    assert database.read("defined").columns == df.columns


def test_oversized_text_raises_and_preserves_existing_rows(spark, database):
    df = transactions(spark, [{}])
    database.write(df, "guarded")
    tables_before = list_table_names(database)
    with pytest.raises(Exception, match="A value of name_orig has more than"):
        database.write(
            transactions(spark, [{"name_orig": "x" + " " * TEXT_LENGTH}]), "guarded"
        )
    assert_same_rows(database.read("guarded"), df)
    assert list_table_names(database) == tables_before


def test_partitioned_read_returns_each_row_once_including_null_keys(spark, database):
    df = transactions(spark, [{"step": step} for step in (None, None, -5, *range(40))])
    database.write(df, "divided")
    partitioned_df = database.read(query="SELECT * FROM divided", split_by="step")
    assert partitioned_df.rdd.getNumPartitions() > 1
    assert_same_rows(partitioned_df, df)
    assert (
        database.read(
            query='SELECT * FROM divided WHERE "step" IS NULL', split_by="step"
        ).count()
        == 2
    )


def test_scoring_input_matches_types_exactly_despite_database_padding(spark, database):
    database.write(transactions(spark, EDGE_CASE_ROWS[:5]), "padded")
    assert_same_rows(
        read_scoring_input(database, "padded").select("tx_id", "type"),
        [(1, "TRANSFER"), (4, "CASH_OUT")],
    )


def test_max_text_length_is_configurable(spark, database):
    df = transactions(spark, [{"name_orig": "x" * (TEXT_LENGTH + 1)}])
    replace(database, text_length=TEXT_LENGTH + 1).write(df, "roomy")
    assert_same_rows(database.read("roomy"), df)


def test_overwrite_with_empty_dataframe_clears_table(spark, database):
    database.write(transactions(spark, [{}]), "emptied")
    database.write(transactions(spark, []), "emptied")
    assert database.read("emptied").isEmpty()
