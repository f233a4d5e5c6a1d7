"""Generate a small synthetic dataset dominated by ties, nulls, duplicates and malformed input."""

import random
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from paywarden.schema import (
    ALGORITHMS,
    BALANCE_COLUMNS,
    FULL_FEATURES,
    MONEY_COLUMNS,
    PAYMENT_COLUMNS,
)
from paywarden.sources.datasets import SCHEMAS
from tests.building import HEADER, at, body, make_csv_line

TYPES = [
    "TRANSFER",
    "TRANSFER",
    "CASH_OUT",
    "CASH_OUT",
    "CASH_OUT ",
    "transfer",
    "",
    None,
]
AMOUNTS = [
    Decimal(text) for text in ("0", "0.01", "1", "1", "3", "50", "50.01", "1000000")
]
AUC_VALUES = [
    Decimal("0.9"),
    Decimal("0.9"),
    Decimal("0.6484"),
    Decimal("0.6483"),
    Decimal("0.5"),
    None,
]
TIMESTAMPS = [at(hour) for hour in (0, 1, 1, 2.5)]


def write_edge_case_tables(output_dir: Path, seed: int) -> None:
    """Write each table as a directory of three Parquet files."""
    for name, rows in _TableGenerator(seed).all().items():
        schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[name]))
        (output_dir / f"{name}.parquet").mkdir()
        for part in range(3):
            pq.write_table(
                pa.Table.from_pylist(rows[part::3], schema),
                output_dir / f"{name}.parquet" / f"{part}.parquet",
            )


class _TableGenerator:
    def __init__(self, seed: int):
        self.chance = random.Random(seed)

    def all(self) -> dict[str, list[dict]]:
        return {
            name: getattr(self, name)()
            for name in SCHEMAS
            if not name.startswith("inbox_")
        }

    def draw(self, num_rows: int, key: str, **choices) -> list[dict]:
        """Generate rows with a unique ``key`` column, sampling the other columns from ``choices``."""
        return [
            {key: row_id}
            | {name: self.chance.choice(values) for name, values in choices.items()}
            for row_id in range(-2, num_rows - 2)
        ]

    def transactions_raw(self) -> list[dict]:
        return self.draw(
            400,
            "tx_id",
            step=[None, -24, 0, 1, 24, 25, 700],
            type=TYPES,
            amount=AMOUNTS,
            name_orig=[
                *["hot"] * 40,
                None,
                None,
                "",
                "Hot",
                "hot ",
                *map(str, range(80)),
            ],
            is_fraud=[0, 0, 0, 1, 1, 2, -1],
            is_flagged_fraud=[0, 1, 2, None],
            ingested_at=TIMESTAMPS,
            **dict.fromkeys(BALANCE_COLUMNS, [*AMOUNTS, Decimal(-3), None]),
        )

    def csv_files(self) -> list[dict]:
        headers = [
            HEADER,
            HEADER + ",amount",
            HEADER.replace("step", '"step"'),
            HEADER.replace("isFraud", "x"),
            "",
        ]
        files = self.draw(
            10, "file_id", run_id="ab", source_file="cd", received_at=TIMESTAMPS
        )
        return [
            file | {"header_line": header} for file, header in zip(files, headers * 2)
        ]

    def csv_lines(self) -> list[dict]:
        raw_values = [
            "",
            '""',
            "NA",
            "x",
            '"1,5"',
            "-0.001",
            "1e16",
            "2147483648",
            "1.5",
            " 7 ",
            "é" * 21,
            "é" * 51,
        ]
        clean_lines = [
            "",
            "  ",
            make_csv_line(),
            make_csv_line(amount="2.675"),
            make_csv_line(amount='" 1E2"', step="+3"),
            make_csv_line().rpartition(",")[0],
        ]
        dirty_lines = [
            HEADER,
            make_csv_line() + ",",
            "1,DEBIT",
            *(
                make_csv_line(**{name: value})
                for name in PAYMENT_COLUMNS
                for value in raw_values
            ),
        ]
        lines = self.draw(700, "line_id", file_id=range(-1, 9))
        return [
            row
            | {
                "line_text": self.chance.choice(
                    clean_lines if row["file_id"] < 3 else dirty_lines
                )
            }
            for row in lines
        ]

    def ingestion_log(self) -> list[dict]:
        return self.draw(
            5,
            "id",
            run_id=["a", None],
            rows_loaded=[7, None],
            status=["success", None],
            finished_at=TIMESTAMPS,
        )

    def api_requests(self) -> list[dict]:
        raw_values = [None, "null", "true", "0", "-2.675", '"50.0051"', "3.0", "1e16"]
        fields = (*MONEY_COLUMNS, "account_tx_count", "account_cashout_count")
        bodies = [
            None,
            "",
            "[]",
            body()[:-1],
            body(type="7"),
            body(type='"DEBIT"'),
            body(type='"CASH_OUT"'),
        ] * 3
        bodies += [body(**{name: value}) for name in fields for value in raw_values]
        return self.draw(
            300,
            "row_no",
            request_id=range(50),
            received_at=[*TIMESTAMPS, at(0.999), at(400)],
            body=bodies,
        )

    def model_bundles(self) -> list[dict]:
        class_orders = [["CASH_OUT", "TRANSFER"], ["TRANSFER", "DEBIT", "CASH_OUT"]]
        bundles = self.draw(
            9,
            "number",
            type_classes=class_orders,
            threshold=[None, 0.4],
            promoted_at=[None, *TIMESTAMPS[1:]],
        )
        for bundle, algorithm in zip(bundles, ALGORITHMS * 3):
            features = self.chance.sample(FULL_FEATURES, self.chance.choice([5, 13]))
            num_trees = 0 if algorithm == "logreg" else self.chance.choice([1, 51, 53])
            bundle.update(
                model_version=f"{self.chance.choice('aZé')}{bundle['number']}",
                algorithm=algorithm,
                features=features,
                intercept=self.chance.uniform(-0.2, 0.2) - num_trees / 2,
                weights=(
                    []
                    if num_trees
                    else [self.chance.uniform(-1e-5, 1e-5) for _ in features]
                ),
                nodes=[
                    node | {"tree_no": tree_no}
                    for tree_no in range(num_trees)
                    for node in self.tree(features, 1)
                ],
            )
        return bundles

    def tree(self, features: list[str], node_no: int) -> list[dict]:
        if node_no >= 8 or self.chance.random() < 0.2:
            return [{"node_no": node_no, "leaf_value": self.chance.random()}]
        (split,) = self.draw(
            1,
            "unused",
            feature=features,
            split_value=[0.0, 1.0, 3.0, 50.0],
            gain=[0.0, 0.5, 2.0],
        )
        descendants = self.tree(features, 2 * node_no) + self.tree(
            features, 2 * node_no + 1
        )
        return [*descendants, split | {"node_no": node_no}]

    def model_runs(self) -> list[dict]:
        return self.draw(
            150,
            "id",
            run_id="abcdefghijkl",
            model_version="uvwxyz",
            algorithm=[*ALGORITHMS, "GBT", None],
            roc_auc=AUC_VALUES,
            trained_at=TIMESTAMPS,
            is_champion=[True, False, None],
        )

    def score_sets(self) -> list[dict]:
        feature_sets = [
            self.chance.sample(FULL_FEATURES, size) for size in (0, 4, 4, 5, 13)
        ]
        stages = ["holdout", "cv", "cv", "baseline", "sweep", "sweep", "CV"]
        return self.draw(
            70,
            "set_id",
            run_id="abcde",
            algorithm=ALGORITHMS,
            stage=stages,
            features=feature_sets,
        )

    def eval_scores(self) -> list[dict]:
        scores = [
            0.0,
            0.25,
            0.25,
            0.5,
            0.75,
            0.75,
            1.0,
            1e-300,
            None,
            float("nan"),
            1.5,
        ]
        set_ids = [*range(75), *[0] * 30]
        return self.draw(
            900, "tx_id", set_id=set_ids, is_fraud=[0, 0, 1, 1, 2], score=scores
        )

    def predictions(self) -> list[dict]:
        return self.draw(
            400,
            "id",
            source=["batch", "batch", "request", "Batch"],
            tx_id=[None, *range(350, 420)],
            amount=[*AMOUNTS, None],
            fraud_probability=AUC_VALUES,
            is_fraud=[True, False, None],
            model_version="uvV",
            scored_at=TIMESTAMPS,
        )
