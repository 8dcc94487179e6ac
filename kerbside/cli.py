"""CLI entry point: `python -m kerbside JOB DATA_DIR [options]`. Load tables first with `ingest_TABLE ROOT DATA_DIR`."""

import argparse
import inspect
from collections.abc import Callable, Sequence
from types import ModuleType
from typing import get_args

from pyspark.sql import DataFrame

from kerbside import ingest
from kerbside.plans import (
    archive,
    cars,
    classifier,
    datasets,
    detector,
    hierarchy,
    labelling,
    labels,
    live,
    overlaps,
    pairs,
    series,
    stills,
    tracking,
    traffic,
)
from kerbside.session import build_session

VIDEO_JOB_MODULES = (
    labelling,
    tracking,
    cars,
    overlaps,
    stills,
    archive,
    traffic,
    series,
    live,
)
IMAGE_JOB_MODULES = (detector, labels, classifier, hierarchy, pairs, datasets)


def _get_public_functions(*modules: ModuleType) -> dict[str, Callable]:
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def get_all_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return all job functions, keyed by name."""
    return _get_public_functions(*VIDEO_JOB_MODULES, *IMAGE_JOB_MODULES)


def _add_parameters(parser: argparse.ArgumentParser, function: Callable) -> None:
    """Add a CLI argument for each parameter after `spark`: positional if it has no default, otherwise an option."""
    for parameter in list(inspect.signature(function).parameters.values())[1:]:
        if parameter.default is parameter.empty:
            parser.add_argument(parameter.name)
        else:
            accepted_types = get_args(parameter.annotation) or [parameter.annotation]
            arg_type = next(
                candidate
                for candidate in (int, float, str)
                if candidate in accepted_types
            )
            flag = f"--{parameter.name.replace('_', '-')}"
            parser.add_argument(
                flag,
                type=arg_type,
                default=parameter.default,
                help="default: %(default)s",
            )


def _build_parser(
    package: str, modules: Sequence[ModuleType]
) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog=f"python -m {package}", description="Run one job on a folder of tables."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, function in _get_public_functions(*modules).items():
        description = inspect.getdoc(function)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.set_defaults(run=function, save=None)
        _add_parameters(subparser, function)
        if inspect.signature(function).return_annotation is DataFrame:
            subparser.add_argument(
                "--save",
                metavar="FOLDER",
                help="store the result as a new Parquet table",
            )
    return parser


def main(
    argv: Sequence[str] | None = None,
    package: str = "kerbside",
    modules: Sequence[ModuleType] = (ingest, *VIDEO_JOB_MODULES, *IMAGE_JOB_MODULES),
) -> None:
    """Run the job named in `argv` and show or save its result. Jobs are the public functions of `modules`."""
    options = vars(_build_parser(package, modules).parse_args(argv))
    job = options.pop("run")
    output_path = options.pop("save")
    result_df = job(build_session(), **options)
    if output_path:
        result_df.write.parquet(output_path)
    elif result_df is not None:
        result_df.show(truncate=80)
