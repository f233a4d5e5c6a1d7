"""Table schemas, feature lists and constants shared by all jobs."""

from typing import NamedTuple

MONEY_TYPE = "decimal(18,2)"
MONEY_TOTAL_TYPE = "decimal(38,2)"
METRIC_TYPE = "decimal(6,4)"

FRAUD = 1
LEGITIMATE = 0
CLASSES = (LEGITIMATE, FRAUD)

DEFAULT_SEED = 42
DEFAULT_THRESHOLD = 0.5

# Transaction types supported by the models. A type's index is its default label encoding.
ELIGIBLE_TYPES = ("CASH_OUT", "TRANSFER")

# Candidate algorithms for a training run, in tie-breaking order.
LOGISTIC = "logreg"
FOREST = "random_forest"
BOOSTED = "gbt"
ALGORITHMS = (LOGISTIC, FOREST, BOOSTED)

BALANCE_COLUMNS = (
    "old_balance_orig",
    "new_balance_orig",
    "old_balance_dest",
    "new_balance_dest",
)
MONEY_COLUMNS = ("amount", *BALANCE_COLUMNS)
SCORING_INPUT_COLUMNS = ("tx_id", "type", *MONEY_COLUMNS)

# Account history features and their default values for unknown accounts.
COLD_START_DEFAULTS = {
    "is_high_amount": 0,
    "account_tx_count": 1,
    "account_cashout_count": 0,
}

# Features in model input order: the full set, and the serving subset derived from the transaction alone.
FULL_FEATURES = (
    "type",
    *MONEY_COLUMNS,
    "balance_diff_orig",
    "balance_diff_dest",
    "orig_zero_start",
    "orig_zero_end",
    *COLD_START_DEFAULTS,
)
SERVING_FEATURES = (
    "balance_diff_orig",
    "orig_zero_end",
    "new_balance_dest",
    "amount",
    "type",
)


class CsvColumn(NamedTuple):
    """A required column in a CSV delivery."""

    header: str
    name: str
    data_type: str
    max_length: int | None = None


# CSV delivery schema, mapping each source header to its table column.
CSV_COLUMNS = (
    CsvColumn("step", "step", "int"),
    CsvColumn("type", "type", "string", 20),
    CsvColumn("amount", "amount", MONEY_TYPE),
    CsvColumn("nameOrig", "name_orig", "string", 50),
    CsvColumn("oldbalanceOrg", "old_balance_orig", MONEY_TYPE),
    CsvColumn("newbalanceOrig", "new_balance_orig", MONEY_TYPE),
    CsvColumn("nameDest", "name_dest", "string", 50),
    CsvColumn("oldbalanceDest", "old_balance_dest", MONEY_TYPE),
    CsvColumn("newbalanceDest", "new_balance_dest", MONEY_TYPE),
    CsvColumn("isFraud", "is_fraud", "int"),
    CsvColumn("isFlaggedFraud", "is_flagged_fraud", "int"),
)
PAYMENT_COLUMNS = tuple(column.name for column in CSV_COLUMNS)

HELD_OUT_METRICS = ("roc_auc", "precision_score", "recall_score", "f1_score")
CV_METRICS = tuple(
    f"cv_{metric}_{stat}"
    for metric in ("auc", "f1", "recall")
    for stat in ("mean", "std")
)


def _fields(names: tuple[str, ...], data_type: str) -> str:
    return ", ".join(f"{name} {data_type}" for name in names)


_PAYMENT_FIELDS = ", ".join(
    f"{column.name} {column.data_type}" for column in CSV_COLUMNS
)

TRANSACTIONS_SCHEMA = f"tx_id bigint, {_PAYMENT_FIELDS}, ingested_at timestamp"
LOADED_TRANSACTIONS_SCHEMA = f"{TRANSACTIONS_SCHEMA}, file_id bigint"
CSV_FILES_SCHEMA = "file_id bigint, run_id string, source_file string, received_at timestamp, header_line string"
CSV_LINES_SCHEMA = "line_id bigint, file_id bigint, line_text string"
QUARANTINE_SCHEMA = f"{CSV_LINES_SCHEMA}, reason string, quarantined_at timestamp"
INBOX_FOLDERS_SCHEMA = (
    "folder_id bigint, run_id string, source_file string, received_at timestamp"
)

INBOX_FILES_SCHEMA = (
    "entry_id bigint, folder_id bigint, file_name string, content binary"
)

INGESTION_LOG_SCHEMA = (
    "id bigint, run_id string, rows_loaded bigint, source_file string, status string, "
    "started_at timestamp, finished_at timestamp"
)
REQUESTS_SCHEMA = "request_id bigint, received_at timestamp, body string"
MODEL_BUNDLES_SCHEMA = (
    "model_version string, algorithm string, features array<string>, type_classes array<string>, "
    "threshold double, promoted_at timestamp, intercept double, weights array<double>, "
    "nodes array<struct<tree_no:int, node_no:int, feature:string, split_value:double, gain:double, leaf_value:double>>"
)
MODEL_RUNS_SCHEMA = (
    "id bigint, run_id string, model_version string, algorithm string, training_rows bigint, "
    f"{_fields(('fraud_rate', *HELD_OUT_METRICS), METRIC_TYPE)}, "
    f"model_path string, trained_at timestamp, is_champion boolean, {_fields(CV_METRICS, METRIC_TYPE)}"
)
PROMOTIONS_SCHEMA = (
    "model_version string, run_id string, algorithm string, promoted_at timestamp"
)
TUNED_THRESHOLDS_SCHEMA = (
    "id bigint, model_version string, threshold double, tuned_at timestamp"
)
SCORE_SETS_SCHEMA = "set_id bigint, run_id string, algorithm string, stage string, fold int, features array<string>"
EVAL_SCORES_SCHEMA = "set_id bigint, tx_id bigint, is_fraud int, score double"
PREDICTIONS_SCHEMA = (
    f"id bigint, source string, tx_id bigint, type string, {_fields(MONEY_COLUMNS, MONEY_TYPE)}, "
    f"fraud_probability {METRIC_TYPE}, is_fraud boolean, model_version string, scored_at timestamp, "
    "request_id bigint, received_at timestamp"
)
