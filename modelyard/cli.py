"""Run one of four end-to-end pipelines on input files, or any job on a table directory."""

import argparse
import dataclasses
import json
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from modelyard import catalog
from modelyard.operators.lifetimes import COVARIATES
from modelyard.plans.classification import RECIPES, classify_csv_files
from modelyard.plans.clustering import (
    DEFAULT_PROBE,
    assign_text_files,
    cluster_text_files,
)
from modelyard.plans.survival import DEFAULT_PROBABILITIES, fit_and_predict
from modelyard.session import get_session
from modelyard.sources.storage import Folder
from modelyard.sources.tables import small_table

# These arguments affect how a command runs or what it prints, but not its output tables.
_NON_IDENTIFYING_ARGS = ("handler", "out", "show", "pace")


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command, write its tables to ``--out`` and show the first rows of the result."""
    arguments = _build_parser().parse_args(argv)
    spark = get_session(f"modelyard {arguments.command}")
    out = Folder(spark, arguments.out)
    _claim_output_dir(out, arguments)
    arguments.handler(spark, arguments, out).show(arguments.show, truncate=60)


def _claim_output_dir(out: Folder, arguments: argparse.Namespace) -> None:
    """Record the command in the output directory, or exit if a different one is recorded.

    Reruns keep completed tables, so only an identical command may reuse a directory.
    """
    settings = {
        name: value
        for name, value in vars(arguments).items()
        if name not in _NON_IDENTIFYING_ARGS
    }
    command = json.dumps(settings, sort_keys=True, default=repr)
    out.publish("command", small_table([(command,)], "command string"))
    if (saved_command := out.read("command").first()["command"]) != command:
        raise SystemExit(
            f"{out.path} holds the output of another command: {saved_command}"
        )


def _classify(
    spark: SparkSession, arguments: argparse.Namespace, out: Folder
) -> DataFrame:
    recipe = RECIPES[arguments.model]
    recipe = dataclasses.replace(
        recipe,
        learner=dataclasses.replace(recipe.learner, **arguments.learner),
        fraction=recipe.fraction if arguments.fraction is None else arguments.fraction,
    )
    options = {"schema": arguments.schema, "text_labels": arguments.text_labels}
    report = classify_csv_files(
        spark, arguments.train, arguments.test, recipe, out.path, **options
    )
    out.read("counts").show()
    return report


def _run_cluster(
    spark: SparkSession, arguments: argparse.Namespace, out: Folder
) -> DataFrame:
    report = cluster_text_files(
        spark,
        arguments.input,
        arguments.k,
        probe=arguments.probe,
        strict=arguments.strict,
        out_dir=out.path,
    )
    out.read("preview").show(truncate=60)
    return report


def _run_assign(
    spark: SparkSession, arguments: argparse.Namespace, out: Folder
) -> DataFrame:
    assignments = assign_text_files(spark, arguments.input, arguments.model, out.path)
    out.read("counts").show()
    return assignments


def _run_survival(
    spark: SparkSession, arguments: argparse.Namespace, out: Folder
) -> DataFrame:
    predictions = fit_and_predict(
        spark.read.parquet(arguments.input),
        covariates=arguments.covariates,
        probabilities=arguments.probabilities,
        out_dir=out.path,
    )
    out.read("parameters").show()
    return out.deliver("predictions", predictions)


def _run_job(
    spark: SparkSession, arguments: argparse.Namespace, out: Folder
) -> DataFrame:
    job = catalog.get_jobs()[arguments.job]
    arg_values = vars(arguments) | {"out_dir": out.path}
    options = {name: arg_values[name] for name in catalog.options(job)}
    result = job(spark, arguments.data, **options)
    # Streaming jobs maintain their own output table, so a copy would go stale.
    return result if "pace" in options else out.deliver("result", result)


def _build_parser() -> argparse.ArgumentParser:
    common = argparse.ArgumentParser(add_help=False)
    common.add_argument(
        "--out", required=True, help="folder for the tables; reuse it to resume"
    )
    common.add_argument(
        "--show", type=int, default=20, help="rows of the result to print"
    )
    parser = argparse.ArgumentParser(prog="modelyard", description=__doc__)
    commands = parser.add_subparsers(dest="command", required=True)

    classify = commands.add_parser(
        "classify", parents=[common], help="train and test a classifier"
    )
    classify.add_argument("model", choices=RECIPES)
    classify.add_argument(
        "--train", required=True, help="CSV files with a header and a label"
    )
    classify.add_argument("--test", required=True, help="CSV files of the same form")
    classify.add_argument("--fraction", type=float, help="share of the images to use")
    classify.add_argument(
        "--learner",
        type=json.loads,
        default={},
        help='settings as JSON: {"max_depth": 12}',
    )
    classify.add_argument(
        "--schema", help="the columns, as in 'label int, p0 int'; else inferred"
    )
    classify.add_argument("--text-labels", action="store_true", help="tell 07 from 7")
    classify.set_defaults(handler=_classify)

    cluster = commands.add_parser(
        "cluster", parents=[common], help="cluster points with k-means"
    )
    cluster.add_argument(
        "--input", required=True, help="text files with a point per line"
    )
    cluster.add_argument("--k", type=int, default=3, help="number of clusters")
    cluster.add_argument(
        "--probe",
        type=float,
        nargs="+",
        default=DEFAULT_PROBE,
        help="a new point to assign",
    )
    cluster.add_argument(
        "--strict", action="store_true", help="fail on a line that is no point"
    )
    cluster.set_defaults(handler=_run_cluster)

    assign = commands.add_parser(
        "assign", parents=[common], help="apply a saved clustering"
    )
    assign.add_argument(
        "--input", required=True, help="text files with a point per line"
    )
    assign.add_argument(
        "--model", required=True, help="the model folder that cluster delivered"
    )
    assign.set_defaults(handler=_run_assign)

    survival = commands.add_parser(
        "survival", parents=[common], help="fit a Weibull model"
    )
    survival.add_argument(
        "--input", required=True, help="Parquet with label, censor and features"
    )
    survival.add_argument(
        "--covariates", type=int, default=COVARIATES, help="length of features"
    )
    survival.add_argument(
        "--probabilities", type=float, nargs="+", default=DEFAULT_PROBABILITIES
    )
    survival.set_defaults(handler=_run_survival)

    run = commands.add_parser("run", help="run a job on a folder of tables")
    job_subparsers = run.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in catalog.get_jobs().items():
        job_parser = job_subparsers.add_parser(
            name,
            parents=[common],
            help=catalog.summary(job).replace("%", "%%"),
            description=job.__doc__,
        )
        job_parser.add_argument(
            "--data", required=True, help="folder with a <name>.parquet per table"
        )
        for option, default in catalog.options(job).items():
            if option != "out_dir":
                _add_option(job_parser, option, default)
        job_parser.set_defaults(handler=_run_job)
    return parser


def _add_option(parser: argparse.ArgumentParser, name: str, default: object) -> None:
    """Add a CLI flag for a job's keyword parameter, inferring its type from the default."""
    if isinstance(default, bool):
        kwargs = {"action": argparse.BooleanOptionalAction}
    elif dataclasses.is_dataclass(default):
        kwargs = {"type": lambda text: dataclasses.replace(default, **json.loads(text))}
        kwargs["metavar"] = "JSON"
    elif isinstance(default, tuple | range):
        is_nested = isinstance(default[0], tuple)
        kwargs = {"type": json.loads if is_nested else type(default[0]), "nargs": "+"}
    else:
        kwargs = {"type": str if default is None else type(default)}
    flag = "--" + name.replace("_", "-")
    parser.add_argument(flag, default=default, help="default: %(default)s", **kwargs)
