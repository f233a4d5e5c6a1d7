"""Ingest CSV deliveries, either all-or-nothing or with invalid records quarantined."""

import logging
from collections.abc import Callable
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, current_timestamp, desc, lit, when

from paywarden.operators.records import (
    validate_deliveries,
    validate_folders,
    read_records,
    find_record_errors,
    cast_and_validate_records,
    cast_valid_records,
)
from paywarden.schema import CSV_FILES_SCHEMA, MONEY_TOTAL_TYPE
from paywarden.session import materialize, create_small_dataframe
from paywarden.sources import files, inbox
from paywarden.sources.deliveries import Deliveries, from_csv
from paywarden.sources.tables import with_next_ids, write_partitioned_tables
from paywarden.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


class DeliveryRejected(ValueError):
    """Raised when a delivery fails validation. The transactions table is left unchanged."""


def load_csv(spark: SparkSession, source: str, target: str, run_id: str) -> int:
    """Overwrite the transactions in the warehouse at ``target`` with a CSV delivery, and return the row count."""
    warehouse = Warehouse(spark, target)
    _require_source_exists(spark, source, run_id, warehouse)
    return require_loaded(
        reload_transactions(from_csv(spark, source, run_id), warehouse)
    )


def load_folder(spark: SparkSession, source: str, target: str, run_id: str) -> int:
    """Like :func:`load_csv`, for a folder whose files may differ in column order, compression or line endings."""
    warehouse = Warehouse(spark, target)
    _require_source_exists(spark, source, run_id, warehouse)
    return require_loaded(
        reload_from_folders(inbox.from_folder(spark, source, run_id), warehouse),
        "folder_id",
    )


def reload_transactions(
    deliveries: Deliveries, warehouse: Warehouse, tag: str | None = None
) -> DataFrame:
    """Apply deliveries as full reloads in arrival order, audit each, and return the validation results.

    All deliveries are validated in one pass before the table is modified. Each valid delivery would overwrite
    the previous one, so only the latest is written. A rerun is loaded and audited again unless its ``tag``
    matches a successful run. In that case, it fails if another load has since superseded that run.
    """
    validation_results = validate_deliveries(
        deliveries.files, find_record_errors(deliveries)
    )
    return _reload(
        deliveries.files,
        "file_id",
        validation_results,
        read_records(deliveries).where,
        warehouse,
        tag,
    )


def reload_from_folders(
    source_inbox: inbox.Inbox, warehouse: Warehouse, tag: str | None = None
) -> DataFrame:
    """Like :func:`reload_transactions`, for folder deliveries, with one validation result and audit entry per folder.

    Each folder is loaded atomically. A folder with no data files is rejected so that it cannot empty the table.
    """
    unpacked = inbox.unpack(source_inbox)

    def read_matching_records(condition: Column) -> DataFrame:
        return read_records(
            Deliveries(
                unpacked.files.filter(condition), unpacked.lines.filter(condition)
            )
        )

    record_errors = find_record_errors(Deliveries(unpacked.files, unpacked.lines))
    validation_results = validate_folders(
        source_inbox.folders, validate_deliveries(unpacked.files, record_errors)
    )
    return _reload(
        source_inbox.folders,
        "folder_id",
        validation_results,
        read_matching_records,
        warehouse,
        tag,
    )


def require_loaded(validation_results: DataFrame, key_column: str = "file_id") -> int:
    """Return the number of rows loaded. If no delivery passed, raise with the latest one's rejection reason."""
    latest = validation_results.orderBy(
        desc("passed"), desc("received_at"), desc(key_column)
    ).first()
    if latest is None:
        raise DeliveryRejected("There is no delivery to load")
    if latest.missing_columns:
        raise DeliveryRejected(
            f"{latest.source_file} lacks the columns {', '.join(latest.missing_columns)}"
        )
    if latest.faulty_records:
        raise DeliveryRejected(
            f"{latest.faulty_records} of the {latest.records} records in {latest.source_file} are faulty"
        )
    if not latest.passed:
        raise DeliveryRejected(
            f"{latest.source_file} has a damaged data file, or none at all"
        )
    return latest.records


def load_with_quarantine(deliveries: Deliveries, warehouse: Warehouse) -> DataFrame:
    """Overwrite the transactions table with valid records and the quarantine table with invalid ones.

    Returns record counts per file and outcome, with the total amount of the loaded records.
    """
    write_records(deliveries, warehouse, "replace")
    loaded_df = warehouse.transactions.read()
    quarantined_df = warehouse.quarantine.read()
    return (
        loaded_df.select("file_id", lit("loaded").alias("outcome"), "amount")
        .unionByName(
            quarantined_df.select("file_id", col("reason").alias("outcome")),
            allowMissingColumns=True,
        )
        .groupBy("file_id", "outcome")
        .agg(
            count("*").alias("records"),
            F.sum("amount").cast(MONEY_TOTAL_TYPE).alias("total_amount"),
        )
    )


def write_records(
    deliveries: Deliveries, warehouse: Warehouse, mode: str, tag: str | None = None
) -> None:
    """Route valid records to the transactions table and invalid ones to quarantine, parsing and writing only once."""
    is_invalid = col("fault").isNotNull()
    records = _as_transactions(
        cast_and_validate_records(read_records(deliveries))
    ).withColumns(
        {
            "line_text": when(is_invalid, col("line_text")),
            "reason": col("fault"),
            "quarantined_at": when(is_invalid, current_timestamp()),
        }
    )
    tables = {
        "transactions": warehouse.transactions,
        "quarantine": warehouse.quarantine,
    }
    write_partitioned_tables(
        records,
        when(is_invalid, "quarantine").otherwise("transactions"),
        tables,
        mode,
        tag,
    )


def _require_source_exists(
    spark: SparkSession, source: str, run_id: str, warehouse: Warehouse
) -> None:
    if not files.exists(spark, source):
        missing_file_df = create_small_dataframe(
            spark, [{"run_id": run_id, "source_file": source}], CSV_FILES_SCHEMA
        )
        _write_audit_log(
            warehouse, _as_failed(missing_file_df), "file_id", datetime.now(UTC)
        )
        raise DeliveryRejected(f"{source} does not exist")


def _reload(
    deliveries_df: DataFrame,
    key_column: str,
    validation_results: DataFrame,
    read_matching_records: Callable[[Column], DataFrame],
    warehouse: Warehouse,
    tag: str | None,
) -> DataFrame:
    """Run validation, load the latest valid delivery, and audit all deliveries. ``key_column`` identifies a delivery."""
    started_at = datetime.now(UTC)
    try:
        validation_results = materialize(validation_results)
        latest_valid = (
            validation_results.filter("passed")
            .orderBy(desc("received_at"), desc(key_column))
            .first()
        )
        if latest_valid is not None:
            valid_df = cast_valid_records(
                read_matching_records(col(key_column) == latest_valid[key_column])
            )
            warehouse.transactions.replace(_as_transactions(valid_df), tag)
            log.info(
                "Loaded %d transactions from %s",
                latest_valid.records,
                latest_valid.source_file,
            )
    except Exception:
        _write_audit_log(warehouse, _as_failed(deliveries_df), key_column, started_at)
        raise
    _write_audit_log(
        warehouse,
        validation_results,
        key_column,
        started_at,
        None if latest_valid is None else tag,
    )
    return validation_results


def _as_transactions(records: DataFrame) -> DataFrame:
    return records.withColumns(
        {"tx_id": col("line_id"), "ingested_at": current_timestamp()}
    )


def _as_failed(deliveries_df: DataFrame) -> DataFrame:
    return deliveries_df.withColumns({"passed": lit(False), "records": lit(0)})


def _write_audit_log(
    warehouse: Warehouse,
    validation_results: DataFrame,
    key_column: str,
    started_at: datetime,
    tag: str | None = None,
) -> None:
    entries = validation_results.withColumns(
        {
            "status": when(col("passed"), "success").otherwise("failed"),
            "rows_loaded": when(col("passed"), col("records")).otherwise(0),
            "started_at": lit(started_at),
            "finished_at": current_timestamp(),
        }
    )
    table = warehouse.ingestion_log
    table.append(with_next_ids(entries, table.read(), ["received_at", key_column]), tag)
