"""Parse the lines of CSV deliveries into typed records and report validation errors."""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_except,
    array_min,
    array_position,
    bool_and,
    bool_or,
    coalesce,
    col,
    count_if,
    desc,
    explode,
    get,
    length,
    lit,
    size,
    struct,
    transform,
    trim,
    when,
)

from paywarden.functions import numbers
from paywarden.functions.csv_fields import null_if_missing, split_fields
from paywarden.operators.columns import with_pushdown_barrier
from paywarden.operators.joins import join_dimension
from paywarden.schema import CSV_COLUMNS, MONEY_TYPE, PAYMENT_COLUMNS, CsvColumn
from paywarden.sources.deliveries import Deliveries

_REQUIRED_HEADERS = [column.header for column in CSV_COLUMNS]

# Limits for the regex fast path. Lines with rarer or wider layouts are validated field by field.
_MAX_PATTERNS = 12
_MAX_PATTERN_FIELDS = 100
_UNUSED_FIELD = r'(?:[^,"]*+|"(?:[^"]++|"")*+")'


def check_required_columns(files: DataFrame) -> DataFrame:
    """Return one row per delivery and required column, indicating whether the header contains that exact name."""
    return files.select(
        "file_id",
        "source_file",
        explode(lit(_REQUIRED_HEADERS)).alias("column_name"),
        split_fields(col("header_line")).alias("names"),
    ).select(
        "file_id",
        "source_file",
        "column_name",
        array_contains("names", col("column_name")).alias("present"),
    )


def read_records(deliveries: Deliveries) -> DataFrame:
    """Return one row per record, with the required columns as strings under their table column names.

    Fields are mapped using each file's own header. Blank lines and lines from unknown files are skipped.
    ``missing_column`` flags an incomplete header, and ``surplus_fields`` flags a line with too many fields.
    """
    return _bind_fields(
        _with_layouts(deliveries.lines, _header_layouts(deliveries.files))
    )


def cast_and_validate_records(records: DataFrame) -> DataFrame:
    """Cast records to the table schema and set ``fault`` to the first validation error, or null if valid."""
    typed_df = records.withColumns(
        {f"typed_{column.name}": _typed(column) for column in CSV_COLUMNS}
    )
    cast_failed = reduce(
        or_,
        (
            col(name).isNotNull() & col(f"typed_{name}").isNull()
            for name in PAYMENT_COLUMNS
        ),
    )
    error_reason = (
        when(col("missing_column"), "missing_column")
        .when(col("surplus_fields"), "surplus_fields")
        .when(col("amount").isNull() | col("is_fraud").isNull(), "null_value")
        .when(numbers.is_negative(col("amount")), "negative_amount")
        .when(cast_failed, "unfit_value")
    )
    typed_cols = (col(f"typed_{name}").alias(name) for name in PAYMENT_COLUMNS)
    return typed_df.select(
        "line_id", "file_id", *typed_cols, error_reason.alias("fault"), "line_text"
    )


def cast_valid_records(records: DataFrame) -> DataFrame:
    """Cast already validated records as :func:`cast_and_validate_records` does, without revalidating them."""
    return records.select(
        "line_id",
        "file_id",
        *(_cast(column).alias(column.name) for column in CSV_COLUMNS),
    )


def find_record_errors(deliveries: Deliveries) -> DataFrame:
    """Return ``line_id``, ``file_id`` and the ``fault`` from :func:`cast_and_validate_records` for every record.

    Splitting and casting a line costs several times as much as one regex match on the whole line. Each common
    layout therefore gets a pattern that matches only valid lines, and only the remaining lines are fully parsed.
    """
    layouts = _header_layouts(deliveries.files)
    eligible = layouts.filter(
        (array_min("at") >= 0) & (col("width") <= _MAX_PATTERN_FIELDS)
    )
    top_layouts = (
        eligible.groupBy("width", "at")
        .count()
        .orderBy(desc("count"), "width", "at")
        .take(_MAX_PATTERNS)
    )
    pattern_no = lit(-1)
    matches = lit(False)
    text = col("line_text")
    for i, (width, positions, _) in enumerate(top_layouts):
        pattern_no = when(
            (col("width") == width) & (col("at") == lit(positions)), i
        ).otherwise(pattern_no)
        matches = when(
            col("pattern_no") == i, text.rlike(_valid_line_pattern(width, positions))
        ).otherwise(matches)
    lines = _with_layouts(
        deliveries.lines, layouts.withColumn("pattern_no", pattern_no)
    )
    validated_df = cast_and_validate_records(
        _bind_fields(lines.withColumn("line_text", when(~matches, text)))
    )
    return validated_df.select(
        "line_id", "file_id", when(text.isNotNull(), col("fault")).alias("fault")
    )


def find_type_violations(records: DataFrame) -> DataFrame:
    """Return one row per value that cannot be cast to its column type, with the full raw text and the reason."""
    checks = [
        when(
            col(column.name).isNotNull() & _typed(column).isNull(),
            struct(
                lit(column.name).alias("column_name"),
                col(column.name).alias("raw_value"),
                _cast_failure_reason(column).alias("reason"),
            ),
        )
        for column in CSV_COLUMNS
    ]
    return (
        records.select("line_id", "file_id", explode(array(*checks)).alias("unfit"))
        .filter(col("unfit").isNotNull())
        .select(
            "line_id", "unfit.column_name", "file_id", "unfit.raw_value", "unfit.reason"
        )
    )


def check_data_quality(deliveries: Deliveries) -> DataFrame:
    """Count null amounts, null labels and negative amounts per delivery. A delivery passes if all counts are 0."""
    checks = {
        "null_amounts": col("amount").isNull(),
        "null_labels": col("is_fraud").isNull(),
        "negative_amounts": numbers.is_negative(col("amount")),
    }
    counts = _count_per_delivery(
        deliveries.files.select("file_id"), read_records(deliveries), checks
    )
    return counts.withColumn("passed", sum(map(col, checks)) == 0)


def validate_deliveries(files: DataFrame, typed_records: DataFrame) -> DataFrame:
    """Add ``records``, ``faulty_records``, ``missing_columns`` and a ``passed`` flag to each delivery."""
    counts = _count_per_delivery(
        files, typed_records, {"faulty_records": col("fault").isNotNull()}
    )
    return counts.withColumn(
        "missing_columns",
        array_except(lit(_REQUIRED_HEADERS), split_fields(col("header_line"))),
    ).withColumn(
        "passed", (size("missing_columns") == 0) & (col("faulty_records") == 0)
    )


def validate_folders(folders: DataFrame, file_results: DataFrame) -> DataFrame:
    """Aggregate the results of :func:`validate_deliveries` per folder.

    A folder passes if it has data files and all of them are intact and pass validation. Data partially
    read from a ``damaged`` file is excluded from the record counts and missing columns.
    """
    is_intact = ~col("damaged")
    missing_cols = (
        when(bool_or(is_intact & array_contains("missing_columns", name)), name)
        for name in _REQUIRED_HEADERS
    )
    counts = {
        "data_files": F.count("*"),
        "damaged_files": count_if("damaged"),
        "records": F.sum(when(is_intact, col("records"))),
        "faulty_records": F.sum(when(is_intact, col("faulty_records"))),
    }
    folder_results = file_results.groupBy("folder_id").agg(
        *(count.alias(name) for name, count in counts.items()),
        array(*missing_cols).alias("missing_columns"),
        bool_and(is_intact & col("passed")).alias("passed"),
    )
    return (
        folders.join(folder_results, "folder_id", "left")
        .fillna(dict.fromkeys(counts, 0) | {"passed": False})
        .withColumn(
            "missing_columns", coalesce(array_compact("missing_columns"), array())
        )
    )


def _header_layouts(files: DataFrame) -> DataFrame:
    """Return each header's field count (``width``) and required column positions (``at``, -1 if missing)."""
    return files.select(
        "file_id", split_fields(col("header_line")).alias("names")
    ).select(
        "file_id",
        size("names").alias("width"),
        transform(
            lit(_REQUIRED_HEADERS),
            lambda name: array_position("names", name).cast("int") - 1,
        ).alias("at"),
    )


def _with_layouts(lines: DataFrame, layouts: DataFrame) -> DataFrame:
    return join_dimension(
        lines.filter(trim("line_text") != ""), layouts, ["file_id"], "line_id"
    )


def _bind_fields(lines: DataFrame) -> DataFrame:
    split_df = lines.withColumn("fields", split_fields(col("line_text")))
    required_fields = (
        null_if_missing(get("fields", get("at", i))) for i in range(len(CSV_COLUMNS))
    )
    return with_pushdown_barrier(split_df, "required", array(*required_fields)).select(
        "line_id",
        "file_id",
        *(get("required", i).alias(name) for i, name in enumerate(PAYMENT_COLUMNS)),
        (size("fields") > col("width")).alias("surplus_fields"),
        array_contains("at", -1).alias("missing_column"),
        "line_text",
    )


def _valid_line_pattern(width: int, positions: Sequence[int]) -> str:
    field_patterns = {
        position: _valid_field_pattern(column)
        for position, column in zip(positions, CSV_COLUMNS)
    }
    return (
        r"\A"
        + ",".join(
            field_patterns.get(position, _UNUSED_FIELD) for position in range(width)
        )
        + r"\z"
    )


def _valid_field_pattern(column: CsvColumn) -> str:
    """Build a regex for commonly formatted values, quoted or unquoted, that are too short to overflow."""
    if column.data_type == "string":
        # Exclude undecodable bytes, which the regex sees as U+FFFD, because their length is ambiguous.
        return rf'(?:[^,"\uFFFD]{{0,{column.max_length}}}+|"[^"\uFFFD]{{0,{column.max_length}}}+")'
    pattern = (
        r"[0-9]{1,15}+(?:\.[0-9]{0,20}+)?+"
        if column.data_type == MONEY_TYPE
        else "[0-9]{1,9}+"
    )
    if column.name not in ("amount", "is_fraud"):
        pattern = f"(?:-?+{pattern})?+"
    return f'(?:{pattern}|"{pattern}")'


def _count_per_delivery(
    files: DataFrame, records: DataFrame, conditions: dict[str, Column]
) -> DataFrame:
    counts = records.groupBy("file_id").agg(
        F.count("*").alias("records"),
        *(count_if(condition).alias(name) for name, condition in conditions.items()),
    )
    return files.join(counts, "file_id", "left").fillna(0, ["records", *conditions])


def _typed(column: CsvColumn) -> Column:
    text = col(column.name)
    if column.data_type == "string":
        return when(length(text) <= column.max_length, text)
    return (
        numbers.to_money(text)
        if column.data_type == MONEY_TYPE
        else numbers.to_int(text)
    )


def _cast(column: CsvColumn) -> Column:
    text = col(column.name)
    return (
        numbers.checked_to_money(text)
        if column.data_type == MONEY_TYPE
        else text.try_cast(column.data_type)
    )


def _cast_failure_reason(column: CsvColumn) -> Column:
    if column.data_type == "string":
        return lit("too_long")
    is_well_formed = (
        numbers.is_number if column.data_type == MONEY_TYPE else numbers.is_integer
    )
    return when(is_well_formed(col(column.name)), "overflow").otherwise("malformed")
