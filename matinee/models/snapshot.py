"""Serving snapshots: the consistent set of ratings and models used to serve all requests.

Models are saved sequentially, so their latest versions may be inconsistent with each other. A snapshot is a single
manifest that pins a version of the matrix and of each model, and publishing it is the only step that changes served
results. A job that fails before that step leaves the previous snapshot in use.
"""

from collections.abc import Iterator, Sequence
from dataclasses import replace
from functools import partial
from itertools import islice
from typing import Any

from matinee.models import ledger
from matinee.models.factors import FactorModel
from matinee.models.matrix import OUTPUT as MATRIX_OUTPUT
from matinee.models.matrix import RatingMatrix
from matinee.models.model_set import MODEL_CLASSES, ModelSet, load_if_present
from matinee.models.user_cf import (
    AUDIENCE_INDEX,
    RATER_INDEX,
    SEARCH_INDEXES,
    UserModel,
)
from matinee.settings import Settings
from matinee.sources import rating_store
from matinee.sources.expiry import RetentionDecision, VersionRef, expire
from matinee.sources.outputs import Version, Workspace

OUTPUT = "snapshot"
MATRIX = "matrix"

# Workspace subfolder for models fitted without a holdout set, kept separate from the evaluated models.
ALL_RATINGS = "all_ratings"

_INDEX_OUTPUTS = [f"{SEARCH_INDEXES}/{name}" for name in (AUDIENCE_INDEX, RATER_INDEX)]
_MODEL_OUTPUTS = [
    *(model_cls.OUTPUT for model_cls in MODEL_CLASSES.values()),
    *_INDEX_OUTPUTS,
    MATRIX_OUTPUT,
]

# Outputs that accumulate versions with every refresh or training run, each listed before its dependencies.
PUBLISHED_OUTPUTS = [
    OUTPUT,
    *(prefix + name for name in _MODEL_OUTPUTS for prefix in ("", f"{ALL_RATINGS}/")),
]
_INPUT_LOGS = ["rating_feed", "recommend_requests", "pair_requests", "title_requests"]
_RESULT_OUTPUTS = ["user_lists", "answers", *ledger.OUTPUTS]
EXPIRABLE_OUTPUTS = [
    *PUBLISHED_OUTPUTS,
    rating_store.OUTPUT,
    *_RESULT_OUTPUTS,
    *(f"quarantine/{log}" for log in _INPUT_LOGS),
]


def _make_version_pin(
    workspace: Workspace, output: str, version: str | None
) -> list[str]:
    if version is None:
        raise ValueError(f"{output} must be saved before it can be served")
    return [workspace.name_of(output), version]


def publish_snapshot(
    workspace: Workspace, models: ModelSet, is_refreshed: bool = False
) -> ModelSet:
    """Publish these saved models as the serving snapshot. They must all be fitted on the same ratings."""
    pins = {
        MATRIX: _make_version_pin(
            models.matrix.workspace, MATRIX_OUTPUT, models.matrix.version
        )
    }
    for name, model in models.present().items():
        if model.matrix.checksum != models.matrix.checksum:
            raise ValueError(f"model {name} rests on other ratings than the snapshot")
        pins[name] = _make_version_pin(
            model.matrix.workspace, model.OUTPUT, model.version
        )
    metadata = {
        "pins": pins,
        "refreshed_from": models.factors.origin if is_refreshed else None,
    }
    version = workspace.output(OUTPUT).latest()
    if version is None or version.facts != metadata:
        with workspace.output(OUTPUT).publish() as version:
            version.facts.update(metadata)
    return replace(models, snapshot=version.name)


def load_snapshot(workspace: Workspace, version: Version) -> ModelSet:
    """Load the models pinned by a snapshot. A corrupt model is logged and skipped without affecting the others."""

    def load_pinned(model_cls: type, output_name: str, pin: VersionRef) -> Any:
        folder = pin.output.removesuffix(output_name).rstrip("/")
        return model_cls.load(
            workspace.child(folder) if folder else workspace, pin.version
        )

    pins = {name: VersionRef(*pin) for name, pin in version.facts["pins"].items()}
    models = (
        (
            load_if_present(
                partial(load_pinned, model_cls, model_cls.OUTPUT, pins[name]), name
            )
            if name in pins
            else None
        )
        for name, model_cls in MODEL_CLASSES.items()
    )
    matrix = load_pinned(RatingMatrix, MATRIX_OUTPUT, pins[MATRIX])
    return ModelSet(matrix, *models, Settings.of(workspace).alpha, version.name)


def find_refreshed_snapshot(workspace: Workspace) -> Version | None:
    """Return the latest refresh's snapshot, or ``None`` if there is none or the factor model was retrained since."""
    version, factor_version = (
        workspace.output(name).latest() for name in (OUTPUT, FactorModel.OUTPUT)
    )
    return (
        version
        if version
        and factor_version
        and version.facts["refreshed_from"] == factor_version.facts["origin"]
        else None
    )


def load_serving_models(workspace: Workspace) -> ModelSet:
    """Load the latest refresh's models, falling back to the trained models, which are first pinned in a snapshot."""
    if (version := find_refreshed_snapshot(workspace)) is None:
        return publish_snapshot(workspace, ModelSet.load(workspace))
    models = load_snapshot(workspace, version)
    n_neighbours = Settings.of(workspace).n_neighbours
    models = replace(
        models,
        item_cf=models.item_cf and replace(models.item_cf, n_neighbours=n_neighbours),
    )
    if (
        models.factors
        and models.user_cf
        and models.user_cf.n_neighbours != n_neighbours
    ):
        refitted = replace(models, user_cf=UserModel.fit(models.matrix).save())
        return publish_snapshot(workspace, refitted, is_refreshed=True)
    return models


def _iter_dependencies(
    ratings: dict[int, str], output: str, version: Version
) -> Iterator[VersionRef]:
    """Yield a version's direct dependencies: a snapshot's pins, a model's matrix, or a matrix's merged ratings."""
    yield from (VersionRef(*pin) for pin in version.facts.get("pins", {}).values())
    if MATRIX in version.facts:
        prefix = f"{ALL_RATINGS}/" if output.startswith(ALL_RATINGS) else ""
        yield VersionRef(prefix + MATRIX_OUTPUT, version.facts[MATRIX])
    if version.facts.get("merged") in ratings:
        yield VersionRef(rating_store.OUTPUT, ratings[version.facts["merged"]])


def expire_versions(
    workspace: Workspace, n_retained: int, outputs: Sequence[str] = EXPIRABLE_OUTPUTS
) -> list[RetentionDecision]:
    """Expire all versions of ``outputs`` except the latest ``n_retained`` of each and those still in use.

    Versions in use are rating versions under a retention hold, all dependencies of the latest ``n_retained`` snapshots
    and models, and the latest ``n_retained`` evaluations of each model, whether or not they finished.
    """
    if n_retained < 1:
        raise ValueError("the current version must be kept")
    rating_versions = {
        version.number: version.name
        for version in workspace.output(rating_store.OUTPUT).history()
    }
    held_numbers = (
        number
        for number in rating_store.get_held_versions(workspace).values()
        if number in rating_versions
    )
    retained = [
        VersionRef(rating_store.OUTPUT, rating_versions[number])
        for number in held_numbers
    ]
    retained += ledger.recent_entries(workspace, n_retained)
    for name in {*PUBLISHED_OUTPUTS, *outputs}:
        retained += (
            VersionRef(name, version.name)
            for version in islice(workspace.output(name).history(), n_retained)
        )
    return expire(
        workspace, outputs, retained, partial(_iter_dependencies, rating_versions)
    )
