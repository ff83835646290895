"""Run any job from the command line: ``python -m pixelmill JOB --input DIR --output DIR``."""

import argparse
import inspect
import logging
import types
import typing
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame

from pixelmill import workspace
from pixelmill.plans import (
    activations,
    csv_training,
    custom_training,
    evaluation,
    image_training,
    inference,
    ingestion,
    live,
    optimisation,
    preparation,
    progress,
)
from pixelmill.session import MALLOC_CONFIG, build_session
from pixelmill.sources.tables import write_table

_JOB_MODULES = (
    ingestion,
    preparation,
    image_training,
    csv_training,
    custom_training,
    inference,
    evaluation,
    progress,
    optimisation,
    activations,
    live,
)

_ALIASES = {"fit_binary_loss_variant": ["fit_slides_variant"]}

Jobs = Mapping[str, Callable[..., DataFrame]]


def discover_jobs(modules: Sequence[types.ModuleType] = _JOB_MODULES) -> Jobs:
    """Return the public functions defined in the job modules, keyed by name."""
    return {
        name: job
        for module in modules
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and not name.startswith("_")
    }


def build_parser(offered: Jobs | None = None) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job and an option for each of the job's keyword parameters."""
    parser = argparse.ArgumentParser(prog="pixelmill", description=__doc__)
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in (offered or discover_jobs()).items():
        description = inspect.getdoc(job)
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(
            name, aliases=_ALIASES.get(name, []), help=summary, description=description
        )
        subparser.set_defaults(job=name)
        subparser.add_argument(
            "--input", required=True, help="folder of input tables or raw files"
        )
        subparser.add_argument("--output", help="folder to write tables beneath")
        subparser.add_argument(
            "--show", type=int, default=20, help="result rows to print"
        )
        subparser.add_argument(
            "--keep-freed-memory",
            action="store_true",
            help="run networks faster in up to 512 MB more a core",
        )
        for parameter in list(inspect.signature(job).parameters.values())[2:]:
            if parameter.name != "output":
                subparser.add_argument(
                    f"--{parameter.name.replace('_', '-')}",
                    default=parameter.default,
                    help="default: %(default)s",
                    **_argument_options(parameter.annotation),
                )
    return parser


def main(arguments: Sequence[str] | None = None, offered: Jobs | None = None) -> None:
    offered = offered or discover_jobs()
    options = vars(build_parser(offered).parse_args(arguments))
    spark_config = MALLOC_CONFIG if options.pop("keep_freed_memory") else {}
    name, data_dir, output, show_rows = (
        options.pop(key) for key in ("job", "input", "output", "show")
    )
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("pixelmill").setLevel(logging.INFO)

    job = offered[name]
    spark = build_session(f"pixelmill {name}", spark_config)
    with workspace.staging(spark):
        if "output" in inspect.signature(job).parameters:
            result_df = job(spark, data_dir, output=output, **options)
        else:
            result_df = job(spark, data_dir, **options)
            if output:
                result_df = write_table(result_df, f"{output}/{name}")
        if show_rows:
            result_df.show(show_rows)


def _argument_options(annotation) -> dict:
    origin = typing.get_origin(annotation)
    type_args = typing.get_args(annotation)
    if origin in (typing.Union, types.UnionType):
        return _argument_options(type_args[0])
    if origin is typing.Literal:
        return {"choices": type_args}
    if origin is list:
        return {"nargs": "*", "type": type_args[0]}
    return (
        {"action": argparse.BooleanOptionalAction}
        if annotation is bool
        else {"type": annotation}
    )
