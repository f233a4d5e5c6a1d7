"""DuckDB SQL fragments shared by the query definitions, mostly common table expressions (CTEs)."""

from paywarden.schema import CSV_COLUMNS, FULL_FEATURES, MONEY_COLUMNS

IS_ELIGIBLE = "type IN ('TRANSFER', 'CASH_OUT')"
MONEY_SELECT_LIST = ", ".join(MONEY_COLUMNS)

CHAMPION_SUBQUERY = """(
    SELECT * FROM model_bundles WHERE promoted_at IS NOT NULL ORDER BY promoted_at DESC, model_version DESC LIMIT 1
)"""
LAST_BOOSTED_SUBQUERY = "(SELECT * FROM model_bundles WHERE algorithm = 'gbt' ORDER BY model_version DESC LIMIT 1)"

_BALANCE_FEATURES = """
    old_balance_orig - new_balance_orig AS balance_diff_orig,
    new_balance_dest - old_balance_dest AS balance_diff_dest,
    CASE WHEN old_balance_orig = 0 THEN 1 ELSE 0 END AS orig_zero_start,
    CASE WHEN new_balance_orig = 0 THEN 1 ELSE 0 END AS orig_zero_end"""

FEATURE_ROWS_CTE = f"""feature_rows AS (
    SELECT tx_id, step, type, {MONEY_SELECT_LIST}, {_BALANCE_FEATURES},
        (name_orig IS NOT NULL AND amount * count(*) OVER account > 3 * sum(amount) OVER account)::INT
            AS is_high_amount,
        CASE WHEN name_orig IS NOT NULL THEN count(*) OVER account END AS account_tx_count,
        CASE WHEN name_orig IS NOT NULL THEN count(if(type = 'CASH_OUT', 1, NULL)) OVER account END
            AS account_cashout_count,
        is_fraud
    FROM transactions_raw
    WINDOW account AS (PARTITION BY name_orig)
    QUALIFY {IS_ELIGIBLE}
)"""

COLD_START_ROWS_CTE = f"""cold_rows AS (
    SELECT *, {_BALANCE_FEATURES}, 0 AS is_high_amount, 1 AS account_tx_count, 0 AS account_cashout_count
    FROM transactions_raw WHERE {IS_ELIGIBLE}
)"""

VALID_SCORES_CTE = "counting AS (SELECT * FROM eval_scores WHERE is_fraud IN (0, 1) AND score BETWEEN 0 AND 1)"

_NUMBER_PATTERN = r"' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *'"


def round_metric(expr: str) -> str:
    """Return SQL that rounds ``expr`` to four decimal places using half-even rounding."""
    return f"(round_even(({expr})::DECIMAL(28,14) * 10000, 0) / 10000)::DECIMAL(6,4)"


def feature_list(
    type_code: str = "(type = 'TRANSFER')::INT", data_type: str = "DOUBLE"
) -> str:
    """Return a SQL list expression containing a row's 13 features."""
    return (
        "["
        + ", ".join(
            f"({type_code if name == 'type' else name})::{data_type}"
            for name in FULL_FEATURES
        )
        + "]"
    )


def probabilities_cte(name: str, input_table: str, key: str, bundles: str) -> str:
    """Build the CTE ``name(key, model_version, probability)`` per row and bundle. Requires ``WITH RECURSIVE``."""
    return f"""{name}_inputs AS (
    SELECT {key}, model_version, algorithm, features, intercept, weights,
        list_transform(features, lambda feature: all_values[list_position({list(FULL_FEATURES)}, feature)]) AS x
    FROM (
        SELECT r.{key}, b.* EXCLUDE (nodes), {feature_list("list_position(type_classes, type) - 1")} AS all_values
        FROM {input_table} r, {bundles} b
    )
), {name}_nodes AS (
    SELECT * EXCLUDE (features), list_position(features, feature) AS axis
    FROM (SELECT model_version, features, unnest(nodes, recursive := true) FROM {bundles})
), {name}_walk AS (
    SELECT {key}, model_version, x, tree_no, node_no, axis, split_value, leaf_value
    FROM {name}_inputs JOIN {name}_nodes USING (model_version) WHERE node_no = 1
    UNION ALL
    SELECT w.{key}, w.model_version, w.x, n.tree_no, n.node_no, n.axis, n.split_value, n.leaf_value
    FROM {name}_walk w JOIN {name}_nodes n ON n.model_version = w.model_version AND n.tree_no = w.tree_no
        AND n.node_no = 2 * w.node_no + (w.x[w.axis] >= w.split_value)::INT
), {name} AS (
    SELECT {key}, model_version, CASE
        WHEN list_count(x) < len(x) THEN NULL
        WHEN algorithm = 'random_forest' THEN mean_leaf
        WHEN algorithm = 'gbt' THEN 1 / (1 + exp(-(intercept + sum_leaf)))
        ELSE 1 / (1 + exp(-(intercept + list_sum(list_transform(x, lambda value, i: value * weights[i])))))
    END AS probability
    FROM {name}_inputs LEFT JOIN (
        SELECT {key}, model_version, avg(leaf_value ORDER BY tree_no) AS mean_leaf,
            sum(leaf_value ORDER BY tree_no) AS sum_leaf
        FROM {name}_walk WHERE axis IS NULL GROUP BY ALL
    ) USING ({key}, model_version)
)"""


def set_metrics(scores_table: str, group_by: str, rank_by: str = "score") -> str:
    """Build the ``set_metrics`` CTE: per-set counts at threshold 0.5 and unrounded metrics. ROC AUC uses mid-ranks."""
    return f"""set_metrics AS (
    SELECT *, coalesce(tp / nullif(tp + fp, 0), 0) AS precision_score,
        coalesce(tp / nullif(fraud_rows, 0), 0) AS recall_score,
        coalesce(2 * tp / nullif(tp + fp + fraud_rows, 0), 0) AS f1_score,
        (fraud_ranks - fraud_rows * (fraud_rows + 1) / 2) / nullif(fraud_rows * legit_rows, 0) AS roc_auc
    FROM (
        SELECT {group_by}, count(*) FILTER (is_fraud = 1) AS fraud_rows, count(*) FILTER (is_fraud = 0) AS legit_rows,
            count(*) FILTER (is_fraud = 1 AND score >= 0.5) AS tp,
            count(*) FILTER (is_fraud = 0 AND score >= 0.5) AS fp,
            sum(mid_rank) FILTER (is_fraud = 1) AS fraud_ranks
        FROM (
            SELECT *, rank() OVER (PARTITION BY {group_by} ORDER BY {rank_by})
                + (count(*) OVER (PARTITION BY {group_by}, {rank_by}) - 1) / 2 AS mid_rank
            FROM {scores_table} WHERE score IS NOT NULL
        ) GROUP BY {group_by}
    )
)"""


def _fields(line_col: str) -> str:
    return f"""list_transform(
        regexp_extract_all({line_col} || ',', '("(?:[^"]|"")*"|[^,]*),', 1),
        lambda field: CASE WHEN field LIKE '"%"' THEN replace(field[2:-2], '""', '"') ELSE field END
    )"""


_REQUIRED_COLUMN_VALUES = ", ".join(
    f"('{column.header}', '{column.name}', '{column.data_type}', {column.max_length or 'NULL'})"
    for column in CSV_COLUMNS
)
_PIVOTED_TEXT_COLUMNS = ", ".join(
    f"max(value) FILTER (column_name = '{column.name}') AS {column.name}"
    for column in CSV_COLUMNS
)

TYPED_PAYMENT_COLUMNS = ", ".join(
    f"TRY_CAST({column.name} AS {column.data_type}) AS {column.name}"
    for column in CSV_COLUMNS
)

CSV_RECORDS_CTE = f"""required(header, column_name, data_type, max_length) AS (VALUES {_REQUIRED_COLUMN_VALUES}),
headers AS (SELECT *, {_fields("header_line")} AS names FROM csv_files),
cells AS (
    SELECT line_id, file_id, column_name, len(fields) > len(names) AS surplus,
        list_position(names, header) AS place,
        CASE WHEN fields[place] NOT IN ('', 'NA', 'N/A', 'NaN', 'nan', 'NULL', 'null') THEN fields[place] END AS value,
        regexp_full_match(value, CASE data_type WHEN 'int' THEN ' *[+-]?[0-9]+ *' ELSE {_NUMBER_PATTERN} END) AS is_number,
        CASE WHEN value IS NULL THEN NULL
            WHEN data_type = 'string' THEN CASE WHEN length(value) > max_length THEN 'too_long' END
            WHEN NOT is_number THEN 'malformed'
            WHEN data_type = 'int' AND TRY_CAST(value AS INT) IS NULL THEN 'overflow'
            WHEN TRY_CAST(value AS DECIMAL(18,2)) IS NULL THEN 'overflow'
        END AS unfit
    FROM (SELECT *, {_fields("line_text")} AS fields FROM csv_lines WHERE trim(line_text, ' ') <> '')
    JOIN headers USING (file_id), required
), records AS (
    SELECT *, CASE WHEN missing_column THEN 'missing_column' WHEN surplus_fields THEN 'surplus_fields'
        WHEN amount IS NULL OR is_fraud IS NULL THEN 'null_value' WHEN negative THEN 'negative_amount'
        WHEN has_unfit THEN 'unfit_value' ELSE 'loaded' END AS outcome
    FROM (
        SELECT line_id, file_id, {_PIVOTED_TEXT_COLUMNS}, bool_or(surplus) AS surplus_fields,
            bool_or(place IS NULL) AS missing_column, count(unfit) > 0 AS has_unfit,
            bool_or(column_name = 'amount' AND is_number AND TRY_CAST(value AS DOUBLE) < 0) AS negative
        FROM cells GROUP BY line_id, file_id
    )
), verdicts AS (
    SELECT *, (SELECT count(*) FROM records r WHERE r.file_id = h.file_id) AS record_count,
        list_has_all(names, (SELECT list(header) FROM required))
            AND file_id NOT IN (SELECT file_id FROM records WHERE outcome <> 'loaded') AS passed
    FROM headers h
)"""


def _request_number(field: str) -> str:
    return f"CASE WHEN regexp_full_match(doc ->> '{field}', {_NUMBER_PATTERN}) THEN TRY_CAST(doc ->> '{field}' AS DOUBLE) END"


def _request_count(field: str, default: int) -> str:
    return f"""CASE WHEN NOT json_exists(doc, '$.{field}') THEN {default}
        WHEN ({_request_number(field)}) % 1 = 0 THEN TRY_CAST(doc ->> '{field}' AS BIGINT) END AS {field}"""


REQUESTS_CTE = f"""requests AS MATERIALIZED (
    SELECT *, {_BALANCE_FEATURES}, 0 AS is_high_amount, CASE
        WHEN NOT coalesce(
            json_type(doc, '$.type') = 'VARCHAR' AND account_tx_count IS NOT NULL AND account_cashout_count IS NOT NULL
            AND {" AND ".join(f"abs({name}) < 1e16" for name in MONEY_COLUMNS)}, false) THEN 'invalid'
        WHEN {IS_ELIGIBLE} THEN 'scored' ELSE 'unsupported_type' END AS status
    FROM (
        SELECT row_number() OVER () AS row_no, request_id, received_at, doc, doc ->> 'type' AS type,
            {", ".join(f"{_request_number(name)} AS {name}" for name in MONEY_COLUMNS)},
            {_request_count("account_tx_count", 1)}, {_request_count("account_cashout_count", 0)}
        FROM (SELECT *, CASE WHEN json_valid(body) THEN body END AS doc FROM api_requests)
    )
), accepted AS (SELECT * FROM requests WHERE status = 'scored')"""

SCORED_REQUESTS_CTE = f"""{REQUESTS_CTE}, {probabilities_cte("scored", "accepted", "row_no", CHAMPION_SUBQUERY)}, answers AS (
    SELECT requests.*, model_version, probability, {round_metric("probability")} AS fraud_probability,
        CASE WHEN status = 'scored' THEN coalesce(threshold, 0.5) END AS threshold_used,
        probability >= threshold_used AS is_fraud
    FROM requests LEFT JOIN scored USING (row_no) LEFT JOIN model_bundles USING (model_version)
)"""

SCORED_REQUESTS_AS_OF_CTE = f"""{REQUESTS_CTE}, {probabilities_cte("scored", "accepted", "row_no", "model_bundles")}, assigned AS (
    SELECT DISTINCT ON (row_no) row_no, model_version, coalesce(threshold, 0.5) AS threshold_used
    FROM requests JOIN model_bundles ON promoted_at <= received_at ORDER BY promoted_at DESC, model_version DESC
), answers AS (
    SELECT request_id, received_at,
        if(requests.status <> 'invalid' AND row_no NOT IN (SELECT row_no FROM assigned), 'no_model', requests.status)
            AS status,
        model_version, {round_metric("probability")} AS fraud_probability, threshold_used,
        probability >= threshold_used AS is_fraud
    FROM requests LEFT JOIN (FROM assigned JOIN scored USING (row_no, model_version)) USING (row_no)
)"""
