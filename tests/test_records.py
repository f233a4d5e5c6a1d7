"""Tests for CSV record parsing and validation. The invalid values are synthetic."""

import csv
import io
import random
from decimal import Decimal

from pyspark.sql.functions import col, raise_error, when

from paywarden.operators import records
from paywarden.plans.ingest import reload_transactions
from paywarden.schema import CSV_COLUMNS, PAYMENT_COLUMNS
from paywarden.sources.warehouse import Warehouse
from tests.building import HEADER, make_deliveries, make_csv_line
from tests.comparing import assert_same_rows


def read(spark, *files):
    return records.read_records(make_deliveries(spark, *files))


def collect_sorted(df, *columns):
    return [
        tuple(row[name] for name in columns)
        for row in sorted(df.collect(), key=lambda row: row.line_id)
    ]


def test_columns_are_mapped_by_per_file_header(spark):
    reordered = [
        ",".join(["memo", *text.split(",")[::-1]]) for text in (HEADER, make_csv_line())
    ]
    quoted = [
        ",".join(f'"{field}"' for field in text.split(","))
        for text in (HEADER, make_csv_line())
    ]
    duplicate_column = [f"{HEADER},amount", f"{make_csv_line()},99"]
    actual = collect_sorted(
        read(spark, [HEADER, make_csv_line()], reordered, quoted, duplicate_column),
        *PAYMENT_COLUMNS,
    )
    assert actual == [tuple(make_csv_line().split(","))] * 4


def test_csv_writer_output_round_trips(spark):
    rng = random.Random(1)
    rows = [
        ["".join(rng.choices('a1 ,"\\é帳\t', k=rng.randint(0, 5))) for _ in CSV_COLUMNS]
        for _ in range(500)
    ] + [['x"' * 50_000] * len(CSV_COLUMNS)]
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator="\n").writerows(rows)
    actual = collect_sorted(
        read(spark, [HEADER, *buffer.getvalue().splitlines()]),
        *PAYMENT_COLUMNS,
        "surplus_fields",
    )
    assert actual == [(*(value or None for value in row), False) for row in rows]


def test_blank_short_and_long_lines(spark):
    actual = read(
        spark,
        [
            HEADER,
            "",
            "   ",
            "\t",
            "7,DEBIT",
            make_csv_line() + ",",
            make_csv_line(name_dest='"a,b"'),
            HEADER,
        ],
    )
    assert collect_sorted(actual, "step", "amount", "surplus_fields") == [
        ("\t", None, False),
        ("7", None, False),
        ("1", "10", True),
        ("1", "10", False),
        ("step", "amount", False),
    ]


def test_ignores_lines_from_unlisted_files(spark):
    deliveries = make_deliveries(
        spark, [HEADER, make_csv_line()], [HEADER, make_csv_line(), make_csv_line()]
    )
    assert (
        records.read_records(
            deliveries._replace(files=deliveries.files.filter("file_id = 1"))
        ).count()
        == 2
    )


def test_null_markers_require_exact_match(spark):
    cases = {
        "": None,
        '""': None,
        "NA": None,
        '"N/A"': None,
        "nan": None,
        "NULL": None,
        "Null": "Null",
        " NA": " NA",
    }
    actual = read(spark, [HEADER, *(make_csv_line(name_orig=text) for text in cases)])
    assert collect_sorted(actual, "name_orig") == [(value,) for value in cases.values()]


def test_amounts_round_to_cents_and_errors_follow_precedence(spark):
    cases = {
        "0": ("0.00", None),
        "-0.00": ("0.00", None),
        "1.005": ("1.01", None),
        " +1.0E7 ": ("10000000.00", None),
        ".5": ("0.50", None),
        "5.": ("5.00", None),
        "5e-3": ("0.01", None),
        "0e50": ("0.00", None),
        "1e-999999999": ("0.00", None),
        "9999999999999999.994": ("9999999999999999.99", None),
        "9999999999999999.995": (None, "unfit_value"),
        "1e99999999999": (None, "unfit_value"),
        "1e2147483647": (None, "unfit_value"),
        "1.23456789012345678E+015": ("1234567890123456.78", None),
        "Infinity": (None, "unfit_value"),
        "1d": (None, "unfit_value"),
        "\t1": (None, "unfit_value"),
        "١٢": (None, "unfit_value"),
        "1 2": (None, "unfit_value"),
        ".": (None, "unfit_value"),
        " ": (None, "unfit_value"),
        "-x": (None, "unfit_value"),
        "-0.001": ("0.00", "negative_amount"),
        "-1e-400": ("0.00", "negative_amount"),
        "-1e400": (None, "negative_amount"),
        "NaN": (None, "null_value"),
        "NaN,1": (None, "surplus_fields"),
    }
    typed_df = records.cast_and_validate_records(
        read(spark, [HEADER, *(make_csv_line(amount=text) for text in cases)])
    )
    assert collect_sorted(typed_df, "amount", "fault") == [
        (value and Decimal(value), error) for value, error in cases.values()
    ]


def make_edge_case_files(count):
    """Yield files with shuffled column orders and one or two valid or invalid edge-case values per line."""
    rng = random.Random(2)
    edge_values = [
        "",
        "NA",
        "-",
        "-1",
        "-0",
        "+1",
        " 1 ",
        "1.",
        ".5",
        "1.005",
        "1e2",
        "0E50",
        "1e-999999999",
        "١٢",
        "1\n",
    ]
    edge_values += [
        "9" * 9,
        "2147483648",
        "9" * 15 + ".995",
        "9" * 16 + ".995",
        "9" * 15 + "." + "9" * 20,
        "0." + "1" * 50,
    ]
    edge_values += [
        "x" * 20,
        "x" * 21,
        "😀" * 20,
        "😀" * 21,
        "y" * 50,
        "y" * 51,
        "a,b",
        '"',
        'a"b',
        'a""b',
        '"a"b',
    ]
    for _ in range(count):
        columns = rng.sample(
            [*zip(HEADER.split(","), make_csv_line().split(",")), ("memo", "rent")],
            len(CSV_COLUMNS) + 1,
        )
        names, defaults = zip(*columns)
        lines = []
        for _ in range(300):
            fields = list(defaults)
            for index in rng.sample(range(len(fields)), rng.randint(1, 2)):
                fields[index] = rng.choice(["{}", '"{}"']).format(
                    rng.choice(edge_values)
                )
            lines.append(",".join(fields))
        yield [
            ",".join(names),
            *lines,
            " ",
            ",".join(defaults[:-1]),
            ",".join(defaults) + ",",
        ]


def test_validate_then_cast_matches_per_field_validation(spark):
    deliveries = make_deliveries(
        spark,
        *make_edge_case_files(records._MAX_PATTERNS + 2),
        [HEADER.replace("step", "hour"), make_csv_line()],
    )
    expected_df = records.cast_and_validate_records(records.read_records(deliveries))
    errors_df = records.find_record_errors(deliveries)
    assert_same_rows(errors_df, expected_df.select("line_id", "file_id", "fault"))
    assert len({row.fault for row in errors_df.collect()}) == 6
    valid_deliveries = deliveries._replace(
        lines=deliveries.lines.join(
            errors_df.filter("fault IS NULL"), "line_id", "semi"
        )
    )
    typed_df = records.cast_valid_records(records.read_records(valid_deliveries))
    assert_same_rows(
        typed_df, expected_df.filter("fault IS NULL").select(*typed_df.columns)
    )


def test_reload_skips_per_field_validation_for_typical_lines(
    spark, tmp_path, monkeypatch
):
    def fail_on_field_check(column):
        return when(
            col(column.name).isNotNull(), raise_error("A field was checked")
        ).cast(column.data_type)

    monkeypatch.setattr(records, "_typed", fail_on_field_check)
    quoted = [
        ",".join(f'"{field}"' for field in text.split(",")[::-1])
        for text in (HEADER, make_csv_line())
    ]
    deliveries = make_deliveries(
        spark,
        quoted,
        [
            HEADER,
            make_csv_line(amount="1.005"),
            make_csv_line(step="", old_balance_orig=-3),
        ],
    )
    warehouse = Warehouse(spark, str(tmp_path))
    assert_same_rows(
        reload_transactions(deliveries, warehouse).select("records", "passed"),
        [(1, True), (2, True)],
    )
    stored = warehouse.transactions.read().select("step", "amount", "old_balance_orig")
    assert_same_rows(stored, [(1, Decimal("1.01"), 30), (None, 10, -3)])


def test_type_violations_report_column_raw_value_and_reason(spark):
    lines = [
        make_csv_line(step="2147483648", is_fraud="1.0"),
        make_csv_line(step=" -2147483648 ", type="😀" * 20, old_balance_orig="-5.555"),
        make_csv_line(type="x" * 21, name_dest="y" * 50 + " "),
        make_csv_line(new_balance_dest=" 1e16", amount='"1,5"'),
    ]
    assert_same_rows(
        records.find_type_violations(read(spark, [HEADER, *lines])).drop("file_id"),
        [
            (0, "step", "2147483648", "overflow"),
            (0, "is_fraud", "1.0", "malformed"),
            (2, "type", "x" * 21, "too_long"),
            (2, "name_dest", "y" * 50 + " ", "too_long"),
            (3, "amount", "1,5", "malformed"),
            (3, "new_balance_dest", " 1e16", "overflow"),
        ],
    )


def test_header_names_require_exact_match(spark):
    deliveries = make_deliveries(
        spark, [HEADER.replace("isFraud", "isfraud").replace("step", "step ")], [""]
    )
    missing_df = records.check_required_columns(deliveries.files).filter("NOT present")
    assert {row.column_name for row in missing_df.filter("file_id = 2").collect()} == {
        "isFraud",
        "step",
    }
    assert missing_df.filter("file_id = 1").count() == len(CSV_COLUMNS)


def test_quality_counts_include_files_without_records(spark):
    invalid_file = [
        HEADER,
        make_csv_line(amount="", is_fraud="NA"),
        make_csv_line(amount=-1),
        make_csv_line(amount="abc"),
        make_csv_line(old_balance_orig=-1),
    ]
    deliveries = make_deliveries(
        spark,
        invalid_file,
        [HEADER],
        [HEADER.replace("isFraud", "label"), make_csv_line()],
    )
    assert_same_rows(
        records.check_data_quality(deliveries),
        [(3, 4, 1, 1, 1, False), (2, 0, 0, 0, 0, True), (1, 1, 0, 1, 0, False)],
    )
