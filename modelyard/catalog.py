"""Job discovery. A job is a public function that takes ``spark`` and ``data_dir`` first."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from modelyard.plans import (
    clustering,
    digit_classification,
    digit_preparation,
    evaluation,
    network_training,
    point_preparation,
    stored_classifiers,
    stored_clusters,
    survival,
    tree_training,
)
from modelyard.streaming import classifiers, clusters, cohorts

Job = Callable[..., DataFrame]

_MODULES = (
    digit_preparation,
    digit_classification,
    tree_training,
    network_training,
    stored_classifiers,
    evaluation,
    point_preparation,
    clustering,
    stored_clusters,
    survival,
    classifiers,
    clusters,
    cohorts,
)


def get_jobs() -> dict[str, Job]:
    """Return all jobs that run on a table directory, keyed by name, in workflow order."""
    return {
        name: member
        for module in _MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(member).parameters)[:2] == ["spark", "data_dir"]
    }


def summary(job: Job) -> str:
    """Return the first line of a job's docstring."""
    return inspect.getdoc(job).splitlines()[0]


def options(job: Job) -> dict[str, object]:
    """Return a job's keyword-only parameters and their defaults."""
    params = inspect.signature(job).parameters.values()
    return {
        param.name: param.default
        for param in params
        if param.kind is param.KEYWORD_ONLY
    }
