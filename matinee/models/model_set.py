"""Container for a workspace's models, any of which may be missing, and their hybrid prediction."""

import logging
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from typing import Self, TypeVar

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matinee.functions.stars import DEFAULT_MEAN
from matinee.models.factors import FactorModel
from matinee.models.item_cf import ItemModel
from matinee.models.matrix import RatingMatrix
from matinee.models.user_cf import UserModel
from matinee.operators.requests import HYBRID, ITEM_CF, SVD, USER_CF
from matinee.settings import ALPHA, Settings
from matinee.sources.outputs import READ_ERRORS, MissingOutputError, Workspace

logger = logging.getLogger(__name__)
Model = TypeVar("Model")

MODEL_CLASSES = {SVD: FactorModel, ITEM_CF: ItemModel, USER_CF: UserModel}


def load_if_present(loader: Callable[[], Model], name: str) -> Model | None:
    try:
        return loader()
    except READ_ERRORS as error:
        logger.warning("model %s is unavailable: %s", name, error)
        return None


@dataclass(frozen=True)
class ModelSet:
    """``alpha`` is the factor model's weight in the hybrid score; ``snapshot`` names the serving manifest."""

    matrix: RatingMatrix
    factors: FactorModel | None = None
    item_cf: ItemModel | None = None
    user_cf: UserModel | None = None
    alpha: float = ALPHA
    snapshot: str | None = None

    @classmethod
    def load(cls, workspace: Workspace) -> Self:
        """Load the saved models with the workspace's blend weight.

        A missing or corrupt model is logged and skipped without affecting the others. So is a model fitted on different
        ratings or a different split than the latest, since its training data may include the current held-out ratings.
        """
        models = {
            name: load_if_present(partial(model_cls.load, workspace), name)
            for name, model_cls in MODEL_CLASSES.items()
        }
        matrices = [model.matrix for model in models.values() if model] or [
            RatingMatrix.load(workspace)
        ]
        latest_matrix = max(matrices, key=lambda matrix: matrix.version)
        for name, model in models.items():
            if model and model.matrix.checksum != latest_matrix.checksum:
                logger.warning(
                    "model %s is unavailable: it was fitted on older ratings or another split",
                    name,
                )
                models[name] = None
        return cls(latest_matrix, *models.values(), Settings.of(workspace).alpha)

    @classmethod
    def load_complete(cls, workspace: Workspace) -> Self:
        """Load all three models, raising ``MissingOutputError`` if any is unavailable."""
        models = cls.load(workspace)
        if missing := [
            name for name in MODEL_CLASSES if not models.availability()[name]
        ]:
            raise MissingOutputError(
                f"{workspace.path} has no usable model {', '.join(missing)}"
            )
        return models

    def present(self) -> dict[str, FactorModel | ItemModel | UserModel]:
        return {
            name: model
            for name, model in zip(
                MODEL_CLASSES, (self.factors, self.item_cf, self.user_cf)
            )
            if model
        }

    def required(self, name: str) -> FactorModel | ItemModel | UserModel:
        if name not in self.present():
            raise MissingOutputError(
                f"{self.matrix.workspace.path} has no usable model {name}"
            )
        return self.present()[name]

    def availability(self) -> dict[str, bool]:
        available = {
            SVD: self.factors is not None,
            USER_CF: self.user_cf is not None,
            ITEM_CF: self.item_cf is not None,
        }
        return {**available, HYBRID: available[SVD] and available[ITEM_CF]}

    def predict_hybrid(self, pairs: DataFrame) -> DataFrame:
        """Append ``factor_score``, ``item_score`` and their blend. A missing model's score is null and is ignored."""
        scored = pairs.withColumns(
            dict.fromkeys(["factor_score", "item_score"], F.lit(None).cast("double"))
        )
        if self.item_cf:
            scored = self.item_cf.predict(scored).withColumn(
                "item_score", F.col("prediction")
            )
        if self.factors:
            scored = self.factors.predict(scored.drop("factor_score"), "factor_score")
        blended_score = self.alpha * F.col("factor_score") + (1 - self.alpha) * F.col(
            "item_score"
        )
        prediction = F.coalesce(
            blended_score, "factor_score", "item_score", F.lit(DEFAULT_MEAN)
        )
        return scored.select(
            *pairs.columns, "factor_score", "item_score", prediction.alias("prediction")
        )
