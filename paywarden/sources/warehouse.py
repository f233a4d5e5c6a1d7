"""Target tables for ingestion jobs."""

from pyspark.sql import SparkSession

from paywarden.schema import (
    INGESTION_LOG_SCHEMA,
    LOADED_TRANSACTIONS_SCHEMA,
    QUARANTINE_SCHEMA,
)
from paywarden.sources.tables import Table


class Warehouse:
    """A directory containing the loaded transactions, the ingestion audit log and quarantined records."""

    def __init__(self, spark: SparkSession, path: str):
        self.transactions = Table(
            spark, f"{path}/transactions", LOADED_TRANSACTIONS_SCHEMA
        )
        self.ingestion_log = Table(spark, f"{path}/ingestion_log", INGESTION_LOG_SCHEMA)
        self.quarantine = Table(spark, f"{path}/quarantine", QUARANTINE_SCHEMA)
