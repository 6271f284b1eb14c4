"""Summary of a workspace's stored outputs as a single JSON dashboard document. Missing outputs are tolerated."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matinee.models.evaluation import MODEL_LABELS
from matinee.models.model_set import ModelSet
from matinee.operators.requests import HYBRID, ITEM_CF, SVD, USER_CF
from matinee.operators.statistics import sparsity_pct
from matinee.sources.outputs import READ_ERRORS, Workspace
from matinee.sources.tables import create_small_table
from matinee.stages.comparison import METRIC_TYPES, MODEL_METRICS, metrics_json
from matinee.stages.dataset import load_dataset

logger = logging.getLogger(__name__)

OUTPUT = "dashboard"
SIZES_SCHEMA = "n_users bigint, n_movies bigint, n_ratings bigint"
LABELS = dict(zip((SVD, USER_CF, ITEM_CF, HYBRID), MODEL_LABELS))


def _get_sizes_and_availability(
    workspace: Workspace,
) -> tuple[tuple[int, int, int], dict[str, bool]]:
    """Return sizes and model availability. Sizes come from the models' matrix, falling back to the prepared dataset."""
    try:
        models = ModelSet.load(workspace)
        matrix = models.matrix
        return (
            matrix.users.count(),
            matrix.n_movies,
            matrix.n_ratings + matrix.n_held_out,
        ), models.availability()
    except READ_ERRORS as exc:
        logger.info("the dashboard shows no models: %s", exc)
    try:
        counts = F.count_distinct("user_id"), F.count_distinct("movie_id"), F.count("*")
        return load_dataset(workspace).ratings.agg(*counts).first(), {}
    except READ_ERRORS as exc:
        logger.info("the dashboard shows no ratings: %s", exc)
        return (0, 0, 0), {}


def publish_dashboard(workspace: Workspace) -> DataFrame:
    """Publish dataset sizes, model availability and stored ``metrics``, and return the stored document."""
    sizes, availability = _get_sizes_and_availability(workspace)
    extra_cols = {
        "sparsity_pct": F.coalesce(F.round(sparsity_pct(), 2), F.lit(0.0)),
        **{f"has_{name}": F.lit(availability.get(name, False)) for name in LABELS},
        "metrics": F.from_json(
            F.lit(metrics_json(workspace)), f"map<string, {MODEL_METRICS}>"
        ),
    }
    return workspace.output(OUTPUT).write(
        create_small_table(workspace.spark, [sizes], SIZES_SCHEMA).withColumns(
            extra_cols
        ),
        "json",
    )


def explode_by_model(dashboard_df: DataFrame) -> DataFrame:
    """Unpivot the dashboard to one row per model with its ``available`` flag, the dataset sizes and its metrics."""
    flag_cols = [F.col(f"has_{name}").alias(label) for name, label in LABELS.items()]
    size_cols = ["n_users", "n_movies", "n_ratings", "sparsity_pct"]
    model_metrics = F.try_element_at("metrics", F.col("model"))
    metric_cols = (
        model_metrics[name].alias(name)
        for name, data_type in METRIC_TYPES.items()
        if data_type == "double"
    )
    unpivoted_df = dashboard_df.unpivot(
        [*size_cols, "metrics"], flag_cols, "model", "available"
    )
    return unpivoted_df.select("model", "available", *size_cols, *metric_cols)
