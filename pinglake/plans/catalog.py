"""Finding the ready-made jobs by name, and reading their settings from text."""

import inspect
from collections.abc import Callable, Iterable, Sequence
from datetime import UTC, datetime
from typing import get_args, get_origin

from pyspark.sql import DataFrame

from pinglake.plans import (
    audits,
    dashboards,
    explore,
    housekeeping,
    ingest,
    latency,
    learning,
    reliability,
    replays,
    reports,
    streams,
)

Job = Callable[..., DataFrame]

_MODULES = (
    ingest,
    streams,
    replays,
    dashboards,
    explore,
    reports,
    reliability,
    latency,
    learning,
    audits,
    housekeeping,
)


def all_jobs() -> dict[str, Job]:
    """Every job by its name, module by module."""
    return {
        name: job
        for module in _MODULES
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and name[0] != "_"
    }


def parse_settings(job: Job, assignments: Iterable[str]) -> dict[str, object]:
    """Keyword arguments for a job from ``name=value`` texts. Lists are separated by commas."""
    _session, _folder, *parameters = inspect.signature(job).parameters.values()
    kinds = {parameter.name: parameter.annotation for parameter in parameters}
    settings = {}
    for assignment in assignments:
        name, _, text = assignment.partition("=")
        if name not in kinds:
            raise ValueError(
                f"{job.__name__} has no setting {name!r}; it takes {list(kinds)}"
            )
        settings[name] = _parse_value(text, kinds[name])
    return settings


def _parse_value(text: str, kind: object) -> object:
    if get_origin(kind) is Sequence:
        return [_parse_value(item, *get_args(kind)) for item in text.split(",")]
    if kind is datetime:
        instant = datetime.fromisoformat(text)
        return instant if instant.tzinfo else instant.replace(tzinfo=UTC)
    return kind(text) if kind in (int, float) else text
