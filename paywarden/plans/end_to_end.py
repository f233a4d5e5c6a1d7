"""End-to-end pipeline from CSV deliveries to stored predictions."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from paywarden.operators.training import Settings
from paywarden.plans.ingest import reload_transactions, require_loaded
from paywarden.plans.scoring import score_batch
from paywarden.plans.training import train_and_promote
from paywarden.sources.deliveries import Deliveries
from paywarden.sources.model_store import ModelStore
from paywarden.sources.predictions import PredictionTable
from paywarden.sources.warehouse import Warehouse


def load_train_and_score(
    deliveries: Deliveries, root: str, run_id: str, settings: Settings = Settings()
) -> DataFrame:
    """Load, train, promote and score under ``root``, and return the predictions with ``label`` and ``algorithm``.

    Retrying with the same ``run_id`` resumes an interrupted run without duplicating rows. If another run has
    since loaded its own data, the retry raises ``SupersededWriteError`` before any training or scoring.
    """
    spark = deliveries.files.sparkSession
    warehouse = Warehouse(spark, root)
    store = ModelStore(spark, f"{root}/models")
    predictions = PredictionTable(spark, f"{root}/predictions")

    if not (warehouse.transactions.has(run_id) and warehouse.ingestion_log.has(run_id)):
        require_loaded(reload_transactions(deliveries, warehouse, tag=run_id))
    transactions = warehouse.transactions.written(run_id)
    champion = (
        train_and_promote(transactions, store, run_id, settings)
        .filter("is_champion")
        .first()
    )
    score_batch(transactions, store.bundles.read(), predictions)

    labels = transactions.select("tx_id", col("is_fraud").alias("label"))
    return (
        predictions.read_batch()
        .join(labels, "tx_id")
        .withColumn("algorithm", lit(champion.algorithm))
    )
