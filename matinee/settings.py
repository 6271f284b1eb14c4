"""Experiment settings, persisted in a workspace and shared by every job that runs in it."""

from dataclasses import asdict, dataclass
from typing import Any, Self

from matinee.operators.cores import CORE_MOVIES, CORE_USERS
from matinee.operators.metrics import MIN_RELEVANT_STARS
from matinee.operators.split import TEST_SHARE
from matinee.sources.outputs import Workspace

OUTPUT = "settings"
N_NEIGHBOURS = 40

# Weight of the matrix factorisation model in the hybrid score.
ALPHA = 0.5


@dataclass(frozen=True)
class Settings:
    """Data preparation, model and evaluation parameters for an experiment.

    A core size of None means no limit. The last three fields define the hyperparameter grid for matrix factorisation.
    """

    core_users: int | None = CORE_USERS
    core_movies: int | None = CORE_MOVIES
    test_share: float = TEST_SHARE
    relevant_stars: float = MIN_RELEVANT_STARS
    n_neighbours: int = N_NEIGHBOURS
    alpha: float = ALPHA
    n_factors: tuple[int, ...] = (50, 100)
    n_passes: tuple[int, ...] = (15, 20)
    regularisation: tuple[float, ...] = (0.02, 0.05)

    def __post_init__(self) -> None:
        if not (0 <= self.test_share < 1 and 0 <= self.alpha <= 1):
            raise ValueError(
                "the test share must be from 0 to below 1, and alpha from 0 to 1"
            )
        sizes = [
            size
            for size in (self.core_users, self.core_movies, self.n_neighbours)
            if size is not None
        ]
        if any(
            min(values, default=0) <= 0
            for values in (sizes, self.n_factors, self.n_passes, self.regularisation)
        ):
            raise ValueError(
                "sizes and grid values must be positive, and each side of the grid needs a value"
            )
        if any(
            value >= 10 or value != round(value, 2) for value in self.regularisation
        ):
            raise ValueError(
                "a regularisation must be below 10 and have at most two decimals"
            )

    @classmethod
    def from_facts(cls, metadata: dict[str, Any]) -> Self:
        return cls(
            **{
                name: tuple(value) if isinstance(value, list) else value
                for name, value in metadata.items()
            }
        )

    def facts(self, *field_names: str) -> dict[str, Any]:
        """Serialise the given fields (all by default) as manifest metadata."""
        selected = {
            name: value
            for name, value in asdict(self).items()
            if name in field_names or not field_names
        }
        return {
            name: list(value) if isinstance(value, tuple) else value
            for name, value in selected.items()
        }

    @classmethod
    def of(cls, workspace: Workspace) -> Self:
        """Load the latest settings from the workspace, falling back to the defaults."""
        version = workspace.root.output(OUTPUT).latest()
        return cls.from_facts(version.facts) if version else cls()

    def store(self, workspace: Workspace) -> None:
        if self != self.of(workspace):
            with workspace.root.output(OUTPUT).publish() as version:
                version.facts.update(self.facts())
