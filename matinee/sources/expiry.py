"""Mark-and-sweep version expiry: versions that are unreachable from a retained version become unreadable."""

from collections.abc import Callable, Iterable, Sequence
from typing import NamedTuple

from matinee.sources.layers import BELOW
from matinee.sources.outputs import MissingOutputError, Version, Workspace

# Retention outcomes: the version stays readable (KEPT), its files remain as a layer of a readable version (UNDERLYING),
# its files are deleted (REMOVED), or its files are unreferenced but were created by an earlier run, so deleting them is
# left to the workspace owner (RECLAIMABLE).
KEPT = "kept"
UNDERLYING = "underlying"
REMOVED = "removed"
RECLAIMABLE = "reclaimable"


class VersionRef(NamedTuple):
    """A workspace-relative reference to a version, which stays valid if the workspace is moved."""

    output: str
    version: str


class RetentionDecision(NamedTuple):
    output: str
    version: str
    fate: str
    path: str


DependencyResolver = Callable[[str, Version], Iterable[VersionRef]]


def _find_reachable_versions(
    workspace: Workspace,
    roots: Iterable[VersionRef],
    get_dependencies: DependencyResolver,
) -> dict[VersionRef, Version]:
    reachable, pending = {}, list(roots)
    while pending:
        if (ref := pending.pop()) in reachable:
            continue
        try:
            reachable[ref] = workspace.output(ref.output).version(ref.version)
        except MissingOutputError:
            continue
        pending += get_dependencies(ref.output, reachable[ref])
    return reachable


def expire(
    workspace: Workspace,
    outputs: Sequence[str],
    roots: Iterable[VersionRef],
    get_dependencies: DependencyResolver,
) -> list[RetentionDecision]:
    """Expire the versions of ``outputs`` that are neither in ``roots`` nor a dependency of a retained version.

    An output's current version is always retained, as is any directory that a running job may still be writing. All
    versions are marked before any file is deleted, so each one is always either intact or raises an error on read.
    List ``outputs`` before their dependencies. An interrupted expiry can be completed by rerunning it.
    """
    current = {
        name: latest for name in outputs if (latest := workspace.output(name).latest())
    }
    retained = _find_reachable_versions(
        workspace,
        [*roots, *(VersionRef(name, latest.name) for name, latest in current.items())],
        get_dependencies,
    )
    underlying = {
        VersionRef(ref.output, name)
        for ref, version in retained.items()
        for name in version.facts.get(BELOW, [])
    }
    candidates = [
        VersionRef(name, version_name)
        for name, latest in current.items()
        for number, version_name in workspace.output(name).folders()
        if number <= latest.number
    ]
    for ref in candidates:
        if ref not in retained:
            workspace.output(ref.output).expire(ref.version)

    def sweep_version(ref: VersionRef) -> str:
        if ref in retained or ref in underlying:
            return KEPT if ref in retained else UNDERLYING
        return (
            REMOVED
            if workspace.output(ref.output).reclaim(ref.version)
            else RECLAIMABLE
        )

    return [
        RetentionDecision(
            *ref, sweep_version(ref), f"{workspace.path}/{ref.output}/{ref.version}"
        )
        for ref in candidates
    ]
