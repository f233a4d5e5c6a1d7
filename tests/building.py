"""Builders for small test inputs. All accounts, payments and requests are synthetic."""

import json
from datetime import UTC, datetime, timedelta
from decimal import Decimal
from functools import reduce

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from paywarden import schema
from paywarden.model import Model, Node
from paywarden.operators.training import Settings
from paywarden.session import create_small_dataframe
from paywarden.sources.deliveries import Deliveries

HEADER = ",".join(column.header for column in schema.CSV_COLUMNS)

# Small ensembles for testing job behavior. The default sizes are tested separately.
SMALL_MODEL_SETTINGS = Settings(
    folds=2, forest_trees=6, forest_depth=4, boosting_rounds=4, boosting_depth=3
)

# Raw JSON amounts mapped to the expected stored decimals. Parsing as a double would get most of them wrong.
MONEY_PRECISION_CASES = {
    "99999999999999.99": "99999999999999.99",
    "1234567890123456.78": "1234567890123456.78",
    '"1234567890123456.785"': "1234567890123456.79",
    '"1.23456789012345678e15"': "1234567890123456.78",
    "0.00499999999999999999": "0.00",
    "1.005e0": "1.01",
    "-1.005": "-1.01",
    "9999999999999999.99": "9999999999999999.99",
    "-9999999999999999.995": "-9999999999999999.99",
}

_DEFAULT_PAYMENT = {
    "step": 1,
    "type": "TRANSFER",
    "amount": 10,
    "name_orig": "A",
    "old_balance_orig": 30,
    "new_balance_orig": 20,
    "name_dest": "Z",
    "old_balance_dest": 0,
    "new_balance_dest": 10,
    "is_fraud": 0,
    "is_flagged_fraud": 0,
}


def at(hours: float) -> datetime:
    return datetime(2025, 3, 1, tzinfo=UTC) + timedelta(hours=hours)


def transactions(spark, row_overrides: list[dict], first_id: int = 1) -> DataFrame:
    """Build one default transfer per entry, applying that entry's column overrides."""
    rows = [
        _DEFAULT_PAYMENT | {"tx_id": tx_id, "ingested_at": at(0)} | overrides
        for tx_id, overrides in enumerate(row_overrides, first_id)
    ]
    for row in rows:
        row.update(
            {
                name: Decimal(str(row[name]))
                for name in schema.MONEY_COLUMNS
                if row[name] is not None
            }
        )
    return create_small_dataframe(spark, rows, schema.TRANSACTIONS_SCHEMA)


def make_csv_line(**overrides) -> str:
    """Build a default CSV record matching ``HEADER``, overriding the raw text of the given fields."""
    return ",".join(str(value) for value in (_DEFAULT_PAYMENT | overrides).values())


def make_deliveries(spark, *files: list[str]) -> Deliveries:
    """Build deliveries from files in arrival order, each a header followed by data lines. File IDs are descending."""
    file_rows, line_rows = [], []
    for arrival_index, (header, *lines) in enumerate(files):
        file_id = len(files) - arrival_index
        file_rows.append(
            {
                "file_id": file_id,
                "run_id": f"run{arrival_index}",
                "source_file": f"{arrival_index}.csv",
                "received_at": at(arrival_index),
                "header_line": header,
            }
        )
        line_rows += [{"file_id": file_id, "line_text": line} for line in lines]
    numbered_rows = [
        row | {"line_id": line_id} for line_id, row in enumerate(line_rows)
    ]
    return Deliveries(
        create_small_dataframe(spark, file_rows, schema.CSV_FILES_SCHEMA),
        create_small_dataframe(spark, numbered_rows, schema.CSV_LINES_SCHEMA),
    )


def body(**overrides: str | None) -> str:
    """Build a default request body. Each keyword sets a field's raw JSON text; None omits the field."""
    fields = {
        name: json.dumps(_DEFAULT_PAYMENT[name])
        for name in ("type", *schema.MONEY_COLUMNS)
    } | overrides
    return (
        "{"
        + ",".join(
            f'"{name}":{text}' for name, text in fields.items() if text is not None
        )
        + "}"
    )


def requests(spark, *entries: tuple[int, float, str | None]) -> DataFrame:
    """Build a requests DataFrame from (request ID, hour offset, body) tuples."""
    rows = [
        {"request_id": request_id, "received_at": at(hours), "body": payload}
        for request_id, hours, payload in entries
    ]
    return create_small_dataframe(spark, rows, schema.REQUESTS_SCHEMA)


def make_stump_model(
    version: str,
    left_probability: float,
    right_probability: float,
    threshold: float | None = None,
) -> Model:
    """Build a decision stump that predicts ``left_probability`` for amounts under 100, else ``right_probability``."""
    nodes = [
        Node(0, 1, "amount", 100.0, 1.0),
        Node(0, 2, leaf_value=left_probability),
        Node(0, 3, leaf_value=right_probability),
    ]
    return Model(
        version,
        schema.FOREST,
        schema.SERVING_FEATURES,
        schema.ELIGIBLE_TYPES,
        threshold,
        nodes=nodes,
    )


def bundles(spark, *models: tuple[Model, float | None]) -> DataFrame:
    """Build a model bundle DataFrame from (model, promotion hour) tuples."""
    bundle_dfs = [
        model.to_bundle(spark).withColumn(
            "promoted_at", lit(None if hours is None else at(hours)).cast("timestamp")
        )
        for model, hours in models
    ]
    return reduce(DataFrame.unionByName, bundle_dfs)


def scores(spark, entries: list[tuple[int, int, float | None]]) -> DataFrame:
    """Build an evaluation scores DataFrame from (set ID, label, score) tuples."""
    rows = [
        {"set_id": set_id, "tx_id": 0, "is_fraud": label, "score": score}
        for set_id, label, score in entries
    ]
    return create_small_dataframe(spark, rows, schema.EVAL_SCORES_SCHEMA)


def pairwise_auc(labeled_scores) -> float:
    """Compute ROC AUC from (label, score) tuples by comparing every fraud-legitimate pair."""
    fraud_scores, legit_scores = (
        np.array(
            [float(score) for label, score in labeled_scores if label == target_label]
        )
        for target_label in (1, 0)
    )
    return float((np.sign(fraud_scores[:, None] - legit_scores) + 1).mean() / 2)
