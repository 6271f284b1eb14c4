"""Shared job inputs: current ratings, the rating matrix, and the models fitted on it."""

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from matinee.concurrency import run_concurrently
from matinee.models.factor_training import train_factors
from matinee.models.factors import FactorModel
from matinee.models.item_cf import ItemModel
from matinee.models.matrix import OUTPUT as MATRIX_OUTPUT
from matinee.models.matrix import RatingMatrix
from matinee.models.service import RecommendationService
from matinee.models.snapshot import (
    ALL_RATINGS,
    find_refreshed_snapshot,
    load_serving_models,
)
from matinee.models.user_cf import UserModel
from matinee.operators.partitioning import repartition_across_cores
from matinee.operators.ratings import latest_ratings, valid_ratings
from matinee.operators.requests import ITEM_CF
from matinee.operators.split import assign_split
from matinee.settings import Settings
from matinee.sources.outputs import MissingOutputError, Workspace
from matinee.sources.rating_store import RatingStore
from matinee.sources.tables import read_table

_FITTERS = {
    FactorModel: lambda matrix: train_factors(matrix).save(),
    ItemModel: lambda matrix: ItemModel.fit(matrix).save(),
    UserModel: lambda matrix: UserModel.fit(matrix).save(),
}
ALL_MODELS = tuple(_FITTERS)


def read_movies(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "movies")


def read_current_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return latest_ratings(read_table(spark, tables_dir, "ratings"))


def _read_current_ratings_by_user(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Read current ratings partitioned by user, so that deduplication, the split and profiles share one shuffle."""
    return latest_ratings(
        repartition_across_cores(
            valid_ratings(read_table(spark, tables_dir, "ratings")), "user_id"
        )
    )


def full_matrix(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> RatingMatrix:
    """Build the rating matrix from all current ratings."""
    workspace = Workspace(spark, output_dir).child(ALL_RATINGS)
    return RatingMatrix.build(
        _read_current_ratings_by_user(spark, tables_dir), workspace
    )


def train_matrix(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> RatingMatrix:
    """Build the training matrix, holding out the workspace's ``test_share`` of each user's current ratings."""
    workspace = Workspace(spark, output_dir)
    test_share = Settings.of(workspace).test_share
    split_ratings = assign_split(
        _read_current_ratings_by_user(spark, tables_dir), test_share
    )
    return RatingMatrix.build(split_ratings, workspace, test_share)


def open_rating_store(workspace: Workspace, tables_dir: str) -> RatingStore:
    return RatingStore(workspace, read_table(workspace.spark, tables_dir, "ratings"))


def fit_and_save(matrix: RatingMatrix, *model_types: type) -> list:
    """Fit the given model types concurrently and return the saved models."""
    return run_concurrently(
        matrix.workspace.spark,
        *(partial(_FITTERS[model_type], matrix) for model_type in model_types)
    )


def _load_matrix_if_present(workspace: Workspace) -> RatingMatrix | None:
    try:
        return RatingMatrix.load(workspace)
    except MissingOutputError:
        return None


def _has_matching_saved_model(
    model_type: type, matrix: RatingMatrix, settings: Settings
) -> bool:
    saved = matrix.workspace.output(model_type.OUTPUT).latest()
    if (
        saved is None
        or saved.facts.get("n_neighbours", settings.n_neighbours)
        != settings.n_neighbours
    ):
        return False
    return (
        matrix.workspace.output(MATRIX_OUTPUT)
        .version(saved.facts["matrix"])
        .facts["checksum"]
        == matrix.checksum
    )


def load_or_fit_models(matrix: RatingMatrix, *model_types: type) -> list:
    """Load the models already saved for the same ratings, split and settings, and fit and save the rest."""
    settings = Settings.of(matrix.workspace)
    missing = [
        model_type
        for model_type in model_types
        if not _has_matching_saved_model(model_type, matrix, settings)
    ]
    fitted = dict(zip(missing, fit_and_save(matrix, *missing)))
    return [
        fitted.get(model_type) or model_type.load(matrix.workspace)
        for model_type in model_types
    ]


def ensure_workspace_models(
    spark: SparkSession, tables_dir: str, output_dir: str | None, *model_types: type
) -> Workspace:
    """Return the workspace at ``output_dir`` after fitting any ``model_types`` missing for its split and settings."""
    workspace = Workspace(spark, output_dir)
    settings, matrix = Settings.of(workspace), _load_matrix_if_present(workspace)
    if matrix is None or matrix.test_share not in (None, settings.test_share):
        matrix = train_matrix(spark, tables_dir, workspace.path)
    fit_and_save(
        matrix,
        *(
            model_type
            for model_type in model_types
            if not _has_matching_saved_model(model_type, matrix, settings)
        )
    )
    return workspace


def load_or_build_full_matrix(workspace: Workspace, tables_dir: str) -> RatingMatrix:
    """Load the workspace's matrix of all ratings, building it if it does not exist."""
    return _load_matrix_if_present(workspace.child(ALL_RATINGS)) or full_matrix(
        workspace.spark, tables_dir, workspace.path
    )


def load_or_fit_full_item_model(workspace: Workspace, tables_dir: str) -> ItemModel:
    """Load the workspace's item-based model of all ratings, fitting and saving it first if it does not exist."""
    full_workspace = workspace.child(ALL_RATINGS)
    if full_workspace.output(ItemModel.OUTPUT).latest() is None:
        ItemModel.fit(load_or_build_full_matrix(workspace, tables_dir)).save()
    return replace(
        ItemModel.load(full_workspace), n_neighbours=Settings.of(workspace).n_neighbours
    )


def load_serving_full_item_model(workspace: Workspace, tables_dir: str) -> ItemModel:
    """Load the item-based model pinned by the latest refresh, so that an incomplete refresh is never served.

    Falls back to ``load_or_fit_full_item_model`` if there is no refreshed snapshot.
    """
    if find_refreshed_snapshot(workspace) is None:
        return load_or_fit_full_item_model(workspace, tables_dir)
    return load_serving_models(workspace).required(ITEM_CF)


def load_or_fit_full_user_model(workspace: Workspace, tables_dir: str) -> UserModel:
    """Load the workspace's user-based model of all ratings, fitting it if it is missing or ``n_neighbours`` changed."""
    full_workspace = workspace.child(ALL_RATINGS)
    saved = full_workspace.output(UserModel.OUTPUT).latest()
    if (
        saved is None
        or saved.facts["n_neighbours"] != Settings.of(workspace).n_neighbours
    ):
        return UserModel.fit(load_or_build_full_matrix(workspace, tables_dir)).save()
    return UserModel.load(full_workspace)


def load_refreshed_factors(trained_model: FactorModel) -> FactorModel | None:
    """Load the latest refresh of a trained factor model, if any. Refreshes of earlier training runs are ignored."""
    full_workspace = trained_model.matrix.workspace.child(ALL_RATINGS)
    saved = full_workspace.output(FactorModel.OUTPUT).latest()
    return (
        FactorModel.load(full_workspace)
        if saved and saved.facts["origin"] == trained_model.origin
        else None
    )


def open_service(
    spark: SparkSession, tables_dir: str, output_dir: str | None, *model_types: type
) -> RecommendationService:
    """Open the service on the workspace's snapshot. If no refresh has run yet, fit any missing ``model_types``."""
    workspace = Workspace(spark, output_dir)
    if find_refreshed_snapshot(workspace) is None:
        ensure_workspace_models(spark, tables_dir, workspace.path, *model_types)
    return RecommendationService(
        workspace, load_serving_models(workspace), read_movies(spark, tables_dir)
    )
