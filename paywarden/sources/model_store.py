"""The model store, and helpers for loading models from a table of bundles."""

from collections.abc import Callable, Collection, Iterator
from itertools import batched
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_max,
    coalesce,
    col,
    collect_list,
    concat,
    desc,
    explode,
    max_by,
    transform,
    unix_micros,
)

from paywarden.model import MAX_CONCURRENT_MODELS, Model
from paywarden.schema import (
    BOOSTED,
    MODEL_BUNDLES_SCHEMA,
    MODEL_RUNS_SCHEMA,
    PROMOTIONS_SCHEMA,
    TUNED_THRESHOLDS_SCHEMA,
)
from paywarden.sources.tables import Table


class ModelNotFound(LookupError):
    """Raised when no saved model matches the lookup."""


class _MergeOnReadTable(Table):
    """A table of immutable rows that merges in updates from an event log at read time."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        merge_fn: Callable[[DataFrame], DataFrame],
    ):
        super().__init__(spark, path, schema)
        self._amend = merge_fn

    def read(self) -> DataFrame:
        return self._amend(super().read())


class ModelStore:
    """A directory containing saved models, the training run history and each run's sample and reports.

    Promoting a model or tuning its threshold is a single log append. The models' ``promoted_at`` and ``threshold``
    and the run history's ``is_champion`` are derived from these logs at read time, so they are always consistent.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self.bundles = _MergeOnReadTable(
            spark, f"{self.path}/bundles", MODEL_BUNDLES_SCHEMA, self._amend_bundles
        )
        self.runs = _MergeOnReadTable(
            spark, f"{self.path}/runs", MODEL_RUNS_SCHEMA, self._flag_champion
        )
        self.promotions = Table(spark, f"{self.path}/promotions", PROMOTIONS_SCHEMA)
        self.thresholds = Table(
            spark, f"{self.path}/thresholds", TUNED_THRESHOLDS_SCHEMA
        )

    def run_table(self, run_id: str, table_name: str) -> Table:
        """Return a table scoped to one run, such as its sample."""
        return Table(
            self.spark, f"{self.path}/by_run/run-{quote(run_id, safe='')}/{table_name}"
        )

    def save(self, model: Model) -> Model:
        """Save a model and return the stored copy. Versions are immutable, so an existing one is never overwritten."""
        stored_df = self.bundles.append(
            model.to_bundle(self.spark), tag=model.model_version
        )
        return _load_first_model(
            stored_df, f"Model {model.model_version} was not saved"
        )

    def champion(self) -> Model:
        return champion(self.bundles.read())

    def _amend_bundles(self, bundles: DataFrame) -> DataFrame:
        """Apply the threshold and promotion logs. ``promotions`` lists all of a bundle's promotion timestamps."""
        if self.thresholds.exists():
            thresholds_df = (
                self.thresholds.read()
                .groupBy("model_version")
                .agg(max_by("threshold", "id").alias("tuned"))
            )
            bundles = bundles.join(thresholds_df, "model_version", "left")
            bundles = bundles.withColumn(
                "threshold", coalesce("tuned", "threshold")
            ).drop("tuned")
        if self.promotions.exists():
            promotions_df = (
                self.promotions.read()
                .groupBy("model_version")
                .agg(collect_list("promoted_at").alias("times"))
            )
            promotion_times = array_compact(
                concat(array("promoted_at"), coalesce("times", array()))
            )
            bundles = bundles.join(promotions_df, "model_version", "left")
            bundles = bundles.withColumns(
                {
                    "promoted_at": array_max(promotion_times),
                    "promotions": promotion_times,
                }
            ).drop("times")
        return bundles

    def _flag_champion(self, runs_df: DataFrame) -> DataFrame:
        latest = (
            get_promoted_bundles(self.promotions.read()).first()
            if self.promotions.exists()
            else None
        )
        if latest is None:
            return runs_df
        is_champion = (col("run_id") == latest.run_id) & col("algorithm").eqNullSafe(
            latest.algorithm
        )
        return runs_df.withColumn("is_champion", is_champion)


class ChampionCache:
    """Loads the champion models needed for a batch of requests and caches them for the next batch."""

    def __init__(self, read_bundles: Callable[[], DataFrame]):
        self._read_bundles = read_bundles
        self._loaded: dict[tuple[str, float | None], Model] = {}

    def during(self, requests_df: DataFrame) -> dict[int, Model]:
        """Return the champions active in the requests' time range, keyed by promotion time in epoch microseconds."""
        received_micros = unix_micros("received_at")
        earliest, latest = requests_df.agg(
            F.min(received_micros), F.max(received_micros)
        ).first()
        if earliest is None:
            return {}
        bundles = self._read_bundles()
        promotion_times = (
            col("promotions")
            if "promotions" in bundles.columns
            else array("promoted_at")
        )
        start_micros = explode(transform(promotion_times, unix_micros)).alias("start")
        promotions_df = bundles.select(start_micros, "model_version", "threshold")
        promotions = {
            row.start: row[1:]
            for row in sorted(promotions_df.filter(col("start") <= latest).collect())
        }
        first_start = max(
            (start for start in promotions if start <= earliest), default=earliest
        )
        keys_by_start = {
            start: key for start, key in promotions.items() if start >= first_start
        }
        if missing_keys := set(keys_by_start.values()) - self._loaded.keys():
            models = load_models(bundles, [version for version, _ in missing_keys])
            self._loaded |= {
                (model.model_version, model.threshold): model for model in models
            }
        self._loaded = {key: self._loaded[key] for key in keys_by_start.values()}
        return {start: self._loaded[key] for start, key in keys_by_start.items()}


def get_promoted_bundles(bundles: DataFrame) -> DataFrame:
    """Return the promoted bundles, most recently promoted (the champion) first."""
    return bundles.filter(col("promoted_at").isNotNull()).orderBy(
        desc("promoted_at"), desc("model_version")
    )


def champion(bundles: DataFrame) -> Model:
    """Load the most recently promoted model, which is not necessarily the latest version."""
    return _load_first_model(
        get_promoted_bundles(bundles), "No model has been promoted"
    )


def last_boosted(bundles: DataFrame) -> Model:
    """Load the boosted model whose version sorts last, whether or not it was promoted."""
    boosted_df = bundles.filter(col("algorithm") == BOOSTED).orderBy(
        desc("model_version")
    )
    return _load_first_model(boosted_df, "There is no boosted model")


def load_model(bundles: DataFrame, model_version: str) -> Model:
    return _load_first_model(
        bundles.filter(col("model_version") == model_version),
        f"There is no model {model_version}",
    )


def load_models(bundles: DataFrame, model_versions: Collection[str]) -> list[Model]:
    matching_df = bundles.filter(col("model_version").isin(*model_versions))
    return [Model.from_bundle(bundle) for bundle in matching_df.collect()]


def iter_models(bundles: DataFrame) -> Iterator[Model]:
    """Yield every model, loading in small batches so that the full history does not have to fit in memory."""
    versions = sorted(
        row.model_version for row in bundles.select("model_version").collect()
    )
    for version_batch in batched(versions, MAX_CONCURRENT_MODELS):
        yield from load_models(bundles, version_batch)


def _load_first_model(bundles: DataFrame, error_message: str) -> Model:
    bundle = bundles.first()
    if bundle is None:
        raise ModelNotFound(error_message)
    return Model.from_bundle(bundle)
