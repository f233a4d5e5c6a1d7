"""Holdout experiments that share one train/test split across fits and cross-validation runs."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from paywarden.model import Model
from paywarden.operators import sampling
from paywarden.operators.evaluation import compute_classification_metrics
from paywarden.operators.features import select_trainable
from paywarden.operators.scoring import score_labelled
from paywarden.operators.training import Settings, TrainingSet, fit_each, can_share_jobs
from paywarden.schema import FRAUD, LEGITIMATE
from paywarden.session import run_in_parallel, materialize, compute_once


class Experiment:
    """A single stratified ``train``/``test`` split of the labelled rows with no missing ``features``.

    Test rows are never used for fitting, oversampling or cross-validation.
    """

    def __init__(
        self,
        df: DataFrame,
        features: Sequence[str],
        type_classes: Sequence[str],
        settings: Settings,
    ):
        self.features = features
        self.type_classes = type_classes
        self.settings = settings
        trainable_df = materialize(select_trainable(df, features))
        split_df = sampling.stratified_split(
            trainable_df, settings.test_share, settings.seed
        )
        self.train = split_df.filter(col("split") == "train").drop("split")
        self.test = split_df.filter(col("split") == "test").drop("split")
        self._whole = TrainingSet(self.train, features, type_classes, settings)
        self._folds = compute_once(self._deal_folds)

    def fit(
        self, algorithm: str, version: str, features: Sequence[str] | None = None
    ) -> Model:
        """Fit a model on the full training set, optionally with a subset of the features."""
        return (
            self._whole if features is None else self._whole.subset(features=features)
        ).fit(algorithm, version)

    def fit_each(
        self, algorithm: str, features: Mapping[str, Sequence[str]]
    ) -> dict[str, Model]:
        """Fit one model per version on the full training set, using that version's features."""
        subsets = {
            version: self._whole.subset(features=feature_names)
            for version, feature_names in features.items()
        }
        return fit_each(self.train.sparkSession, algorithm, subsets)

    def shares_jobs(self, algorithm: str) -> bool:
        """Return whether :meth:`fit_with_folds` runs fewer Spark jobs than fitting and cross-validating separately."""
        return can_share_jobs(algorithm, [self._whole]) and can_share_jobs(
            algorithm, self._fold_subsets(algorithm).values()
        )

    def fit_with_folds(self, algorithm: str, version: str) -> tuple[Model, list[Model]]:
        """Fit a model on the full training set and the fold models for :meth:`cross_validate` in one batch."""
        model, *fold_models = self._fit_together(
            algorithm, {version: self._whole} | self._fold_subsets(algorithm)
        )
        return model, fold_models

    def class_counts(self, algorithm: str) -> dict[str, int]:
        """Return the fraud and legitimate training row counts before and after the algorithm's oversampling."""
        stages = {
            "before": self._whole.sizes,
            "after": self._whole.fitted_sizes(algorithm),
        }
        classes = {"fraud": FRAUD, "legit": LEGITIMATE}
        return {
            f"{name}_{stage}": counts[label]
            for stage, counts in stages.items()
            for name, label in classes.items()
        }

    def held_out_scores(self, model: Model) -> DataFrame:
        """Score the test set and return each row's ``tx_id``, label and ``score``."""
        return materialize(score_labelled(self.test, model))

    def cross_validate(
        self, algorithm: str, fold_models: Sequence[Model] = ()
    ) -> DataFrame:
        """Return each fold's unrounded metrics from a model fit on the other folds. All algorithms use the same folds.

        Pass ``fold_models`` from :meth:`fit_with_folds` to reuse them; otherwise they are fit here.
        """
        models = fold_models or self._fit_together(
            algorithm, self._fold_subsets(algorithm)
        )

        def score_fold(fold: int) -> DataFrame:
            (_, val_df), model = self._folds()[fold], models[fold]
            scores = score_labelled(val_df, model).withColumns(
                {"algorithm": lit(algorithm), "fold": lit(fold)}
            )
            return materialize(scores)

        scores = run_in_parallel(
            self.train.sparkSession, score_fold, range(self.settings.folds)
        )
        return compute_classification_metrics(
            reduce(DataFrame.unionByName, scores), ["algorithm", "fold"]
        )

    def _fit_together(
        self, algorithm: str, subsets: Mapping[str, TrainingSet]
    ) -> list[Model]:
        return list(
            fit_each(
                self.train.sparkSession, algorithm, subsets, team_fits=len(subsets)
            ).values()
        )

    def _fold_subsets(self, algorithm: str) -> dict[str, TrainingSet]:
        return {
            f"{algorithm}_fold_{fold}": training_set
            for fold, (training_set, _) in enumerate(self._folds())
        }

    def _deal_folds(self) -> list[tuple[TrainingSet, DataFrame]]:
        fold_col = sampling.fold_number(
            self.train, self.settings.folds, self.settings.seed
        )
        return [
            (self._whole.subset(fold_col != i), self.train.filter(fold_col == i))
            for i in range(self.settings.folds)
        ]
