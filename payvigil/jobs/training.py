"""End-to-end training pipeline with resumable stages: features, fold models, blending, reports and predictions."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payvigil.evaluation.curves import top_percent_capture
from payvigil.evaluation.decisions import two_stage_policy
from payvigil.evaluation.reports import (
    ALL_FOLDS,
    classification_report,
    evaluate,
    build_leaderboard,
)
from payvigil.evaluation.thresholds import threshold_sweep
from payvigil.features.matrix import CHALLENGER_ONLY_FEATURES, get_feature_names
from payvigil.jobs.dataset import Dataset, digest
from payvigil.jobs.outputs import publish_predictions
from payvigil.models.blending import (
    Blend,
    best_blend,
    blend_report,
    load_blends,
    save_blends,
    tune_blends,
)
from payvigil.models.boosters import (
    CURRENT_BOOSTERS,
    FULL_EFFORT,
    PREVIOUS_BOOSTERS,
    Booster,
    Effort,
)
from payvigil.models.diagnostics import (
    block_ablation,
    fold_report,
    learning_curves,
    top_features,
)
from payvigil.models.ensemble import Ensemble, FoldModels, recipes_for, train_ensemble
from payvigil.operators.parallel import map_parallel
from payvigil.sources import files
from payvigil.sources.scratch import scratch_scope
from payvigil.sources.stored import StoredTable, VersionedFolder


@dataclass(frozen=True)
class ModelVersion:
    """A model configuration: its boosters (main model first) and excluded features. Blending needs three boosters."""

    name: str
    boosters: Sequence[Booster]
    without: Sequence[str] = ()


CHALLENGER = ModelVersion("challenger", CURRENT_BOOSTERS)
CHAMPION = ModelVersion("champion", PREVIOUS_BOOSTERS, without=CHALLENGER_ONLY_FEATURES)
MAIN_MODEL_ONLY = ModelVersion("main_model", CURRENT_BOOSTERS[:1])


class TrainingRun:
    """A training run of one model version on a dataset. Stages are computed lazily or reused from an earlier run.

    Each stage's commit id is derived from the stored version of the upstream stage, so rebuilding a stage
    invalidates all downstream stages.
    """

    def __init__(
        self,
        dataset: Dataset,
        effort: Effort = FULL_EFFORT,
        version: ModelVersion = CHALLENGER,
    ):
        self.spark = dataset.spark
        self.dataset = dataset
        self.effort = effort
        self.version = version
        self.location = files.join(dataset.output, version.name)
        self.models = VersionedFolder(self.spark, files.join(self.location, "models"))

    @property
    def features(self) -> list[str]:
        return [
            name
            for name in get_feature_names(self.dataset.matrix)
            if name not in self.version.without
        ]

    @cached_property
    def ensemble(self) -> Ensemble:
        commit_id = digest(self.dataset.fingerprint, self.effort, self.version)
        if self.models.holds(commit_id):
            return Ensemble.load(self.spark, self.models.latest())
        trained = train_ensemble(
            self.dataset.matrix,
            recipes_for(self.version.boosters, self.features),
            self.effort,
        )

        def save(folder: str) -> None:
            trained.save(self.spark, folder)
            self.dataset.save_settings(folder)

        self.models.publish(save, commit_id)
        return trained

    @property
    def main_model(self) -> FoldModels:
        return next(iter(self.ensemble.members.values()))

    @cached_property
    def scores(self) -> DataFrame:
        """Per-booster scores: out-of-fold for labelled users, averaged across folds for unlabelled users."""
        return self._stage("scores", lambda: self.ensemble.score(self.dataset.matrix))

    @cached_property
    def blends(self) -> list[Blend]:
        def tune_and_save(folder: str) -> None:
            save_blends(
                self.spark,
                folder,
                tune_blends(self.scores, list(self.ensemble.members)),
            )

        blend_folder = VersionedFolder(self.spark, files.join(self.location, "blend"))
        blend_folder.publish(tune_and_save, self._commit)
        return load_blends(self.spark, blend_folder.latest())

    @property
    def blend(self) -> Blend:
        return best_blend(self.blends)

    @cached_property
    def blended(self) -> DataFrame:
        """`scores` with an added `score` column from the best blend."""
        return self._stage("blended_scores", lambda: self.blend.apply(self.scores))

    @property
    def labelled(self) -> DataFrame:
        return self.blended.filter(F.col("is_fraud").isNotNull())

    @property
    def unlabelled(self) -> DataFrame:
        return self.blended.filter(F.col("is_fraud").isNull())

    def write_reports(self, ablation: bool = False) -> dict[str, DataFrame]:
        """Write the out-of-fold evaluation reports under `reports`. Ablation refits the main model eight times."""
        labelled = self.labelled
        model_names = list(self.ensemble.members)
        builders = {
            "metrics": lambda: evaluate(labelled),
            "classification": lambda: classification_report(labelled),
            "top_percent_capture": lambda: top_percent_capture(labelled),
            "threshold_sweep": lambda: threshold_sweep(labelled),
            "two_stage_policy": lambda: two_stage_policy(labelled),
            "leaderboard": lambda: build_leaderboard(labelled, model_names),
            "blends": lambda: blend_report(self.spark, self.blends),
            "folds": lambda: fold_report(labelled, self.ensemble, self.effort),
            "learning_curves": lambda: learning_curves(
                labelled, self.ensemble, self.effort
            ),
            "feature_importance": lambda: top_features(self.spark, self.main_model),
        }
        if ablation:
            builders["ablation"] = self.ablation
        reports = map_parallel(
            self.spark,
            lambda name: self._stage(f"reports/{name}", builders[name]),
            builders,
        )
        return dict(zip(builders, reports))

    def ablation(self) -> DataFrame:
        return block_ablation(
            self.dataset.matrix.drop(*self.version.without),
            self.main_model,
            self.effort,
        )

    def write_verdicts(self) -> DataFrame:
        """Write unlabelled users' predictions to the dataset's output; return them with scores and blend metadata."""
        predictions = publish_predictions(
            self.unlabelled, self.blend.threshold, self.dataset.output
        )
        blend_metadata = {
            "method": self.blend.method,
            "threshold": self.blend.threshold,
            "oof_f1": self.blend.f1,
        }
        return predictions.join(
            self.unlabelled.select("id_user", "score"), "id_user"
        ).withColumns({name: F.lit(value) for name, value in blend_metadata.items()})

    def summary(self) -> DataFrame:
        """Return each booster's F1 with the version's feature count and the blend's method, threshold and F1."""
        overall = build_leaderboard(self.labelled, list(self.ensemble.members)).filter(
            F.col("fold") == ALL_FOLDS
        )
        return overall.select(
            F.lit(self.version.name).alias("version"),
            F.lit(len(self.features)).alias("n_features"),
            F.lit(self.blend.method).alias("method"),
            F.lit(self.blend.threshold).alias("threshold"),
            F.lit(self.blend.f1).alias("blend_f1"),
            "model",
            F.col("f1").alias("model_f1"),
        )

    @cached_property
    def _commit(self) -> str:
        return digest(list(self.ensemble.members), self.models.current())

    def _stage(self, name: str, build: Callable[[], DataFrame]) -> DataFrame:
        with scratch_scope(self.spark):
            return StoredTable(
                self.spark, files.join(self.location, name)
            ).reuse_or_build(self._commit, build)


def run_end_to_end(
    dataset: Dataset, effort: Effort = FULL_EFFORT, ablation: bool = False
) -> DataFrame:
    """Train the current model version, write its reports and predictions, and return the predictions."""
    run = TrainingRun(dataset, effort)
    run.write_reports(ablation)
    return run.write_verdicts()
