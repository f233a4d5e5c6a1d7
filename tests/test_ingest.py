import gzip
from decimal import Decimal

import pytest

from paywarden.plans.ingest import (
    DeliveryRejected,
    load_csv,
    load_with_quarantine,
    reload_transactions,
)
from paywarden.sources.deliveries import from_csv
from paywarden.sources.warehouse import Warehouse
from tests.building import HEADER, make_deliveries, make_csv_line
from tests.comparing import assert_same_rows


@pytest.fixture
def target(tmp_path):
    return str(tmp_path / "warehouse")


@pytest.fixture
def warehouse(spark, target):
    return Warehouse(spark, target)


def write_csv(path, *lines):
    path.write_text("\n".join(lines))
    return str(path)


def test_reload_keeps_latest_valid_delivery_and_audits_all(spark, warehouse):
    deliveries = make_deliveries(
        spark,
        [HEADER, make_csv_line(step=1)],
        [HEADER, make_csv_line(step=2), "", make_csv_line(step=2)],
        [HEADER, make_csv_line(step=3), make_csv_line(amount=-1)],
    )
    reload_transactions(deliveries, warehouse)

    stored = warehouse.transactions.read().collect()
    assert [row.step for row in stored] == [2, 2]
    assert len({row.tx_id for row in stored}) == 2 and all(
        row.ingested_at for row in stored
    )
    log = sorted(warehouse.ingestion_log.read().collect())
    assert [(row.id, row.run_id, row.status, row.rows_loaded) for row in log] == [
        (1, "run0", "success", 1),
        (2, "run1", "success", 2),
        (3, "run2", "failed", 0),
    ]
    assert all(row.started_at <= row.finished_at for row in log)


def test_empty_delivery_truncates_table(spark, warehouse):
    reload_transactions(make_deliveries(spark, [HEADER, make_csv_line()]), warehouse)
    reload_transactions(make_deliveries(spark, [HEADER]), warehouse)
    assert warehouse.transactions.read().isEmpty()


def test_loading_a_file_twice_keeps_one_copy_and_two_audit_rows(
    spark, tmp_path, target, warehouse
):
    source = write_csv(tmp_path / "day.csv", HEADER, make_csv_line(), make_csv_line())
    assert [load_csv(spark, source, target, "monday") for _ in range(2)] == [2, 2]
    assert warehouse.transactions.read().count() == 2
    assert_same_rows(
        warehouse.ingestion_log.read().select("id", "source_file"),
        [(1, source), (2, source)],
    )


@pytest.mark.parametrize(
    ("lines", "complaint"),
    [
        ([HEADER, make_csv_line(), make_csv_line(amount="abc")], "1 of the 2 records"),
        (
            [HEADER.replace("isFraud", "isfraud"), make_csv_line()],
            "lacks the columns isFraud",
        ),
        ([], "lacks the columns step"),
    ],
)
def test_rejected_file_leaves_table_unchanged(
    spark, tmp_path, target, warehouse, lines, complaint
):
    load_csv(
        spark,
        write_csv(tmp_path / "good.csv", HEADER, make_csv_line(step=7)),
        target,
        "monday",
    )
    with pytest.raises(DeliveryRejected, match=complaint):
        load_csv(spark, write_csv(tmp_path / "bad.csv", *lines), target, "tuesday")
    assert_same_rows(warehouse.transactions.read().select("step"), [(7,)])
    assert_same_rows(
        warehouse.ingestion_log.read().select("status"), [("success",), ("failed",)]
    )


def test_reads_all_lines_from_split_and_compressed_files(spark, tmp_path, set_conf):
    set_conf("spark.sql.files.maxPartitionBytes", "2000")
    lines = [
        make_csv_line(step=step, name_orig=name)
        for step in range(100)
        for name in ('"a,""b"""', " c\\", "#d")
    ] + [HEADER]
    lines += ['"1","TRANSFER"', " 2 ", "#3"]
    write_csv(tmp_path / "0.csv", HEADER, *lines)
    (tmp_path / "1.csv.gz").write_bytes(
        gzip.compress("\r\n".join([HEADER, *lines]).encode("utf-8-sig"))
    )
    delivery = from_csv(spark, str(tmp_path), "monday")
    assert delivery.files.first().header_line == HEADER
    assert_same_rows(
        delivery.lines.select("line_text"), [(text,) for text in lines * 2]
    )
    assert delivery.lines.select("line_id").distinct().count() == 2 * len(lines)


def test_aborted_load_is_audited(spark, tmp_path, target, warehouse):
    write_csv(tmp_path / "0.csv", HEADER, make_csv_line())
    write_csv(tmp_path / "1.csv", ",".join(HEADER.split(",")[::-1]), make_csv_line())
    with pytest.raises(Exception, match="header does not conform"):
        load_csv(spark, f"{tmp_path}/*.csv", target, "mixed headers")
    with pytest.raises(DeliveryRejected, match="does not exist"):
        load_csv(spark, f"{tmp_path}/late.csv", target, "no file")
    assert not warehouse.transactions.exists()
    assert_same_rows(
        warehouse.ingestion_log.read().select("run_id", "status", "rows_loaded"),
        [("mixed headers", "failed", 0), ("no file", "failed", 0)],
    )


def test_quarantine_preserves_raw_lines_and_is_idempotent(spark, warehouse):
    deliveries = make_deliveries(
        spark,
        [
            HEADER,
            make_csv_line(amount=1.005),
            make_csv_line(amount=2),
            make_csv_line(step="x"),
        ],
        ["step", "1"],
    )
    load_with_quarantine(deliveries, warehouse)
    outcomes = load_with_quarantine(deliveries, warehouse)
    assert_same_rows(
        outcomes,
        [
            (2, "loaded", 2, Decimal("3.01")),
            (2, "unfit_value", 1, None),
            (1, "missing_column", 1, None),
        ],
    )
    assert warehouse.transactions.read().count() == 2
    assert_same_rows(
        warehouse.quarantine.read().select("file_id", "line_text", "reason"),
        [(2, make_csv_line(step="x"), "unfit_value"), (1, "1", "missing_column")],
    )
