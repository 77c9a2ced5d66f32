"""Command-line interface that exposes each job as a subcommand and its parameters as options."""

from __future__ import annotations

import argparse
import datetime
import inspect
import logging
from collections.abc import Callable, Sequence
from types import ModuleType

from pyspark.sql import DataFrame

from wardline.plans import (
    admissions,
    encounters,
    evaluation,
    exploration,
    features,
    interpretation,
    outcomes,
    quality,
    scoring,
    training,
)
from wardline.session import build_session
from wardline.streaming import admissions as admission_streams
from wardline.streaming import encounters as encounter_streams
from wardline.streaming import scoring as scoring_streams

log = logging.getLogger(__name__)

DESCRIPTION = "Hospital outcomes and readmission risk on Spark."
JOB_MODULES = (
    *(encounters, admissions, quality, outcomes, exploration),
    *(features, training, interpretation, evaluation, scoring),
    *(encounter_streams, admission_streams, scoring_streams),
)

# Keyword arguments for ``add_argument``, keyed by the job parameter's type annotation.
_ARGPARSE_KWARGS_BY_TYPE = {
    "DataDir": {"nargs": "+", "metavar": "FOLDER"},
    "str": {},
    "str | None": {},
    "int": {"type": int},
    "int | None": {"type": int},
    "float": {"type": float},
    "bool": {"action": "store_true"},
    "bool | None": {"action": argparse.BooleanOptionalAction},
    "datetime.date": {"type": datetime.date.fromisoformat},
}


def discover_jobs(
    modules: Sequence[ModuleType] = JOB_MODULES,
) -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in ``modules`` that return a DataFrame, keyed by name."""
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and function.__annotations__.get("return") == "DataFrame"
    }


def _add_options(
    subparser: argparse.ArgumentParser, job: Callable[..., DataFrame]
) -> None:
    _, *parameters = inspect.signature(job).parameters.values()
    for parameter in parameters:
        kwargs = dict(_ARGPARSE_KWARGS_BY_TYPE[parameter.annotation])
        if parameter.default is parameter.empty:
            kwargs["required"] = True
        elif parameter.default is not None:
            kwargs |= {"default": parameter.default, "help": "default: %(default)s"}
        subparser.add_argument(f"--{parameter.name.replace('_', '-')}", **kwargs)
    subparser.add_argument(
        "--highest",
        metavar="COLUMN",
        help="sort the result by this column, highest first",
    )
    subparser.add_argument(
        "--save",
        metavar="FOLDER",
        help="write the result to this new folder as Parquet",
    )
    subparser.add_argument(
        "--show",
        metavar="ROWS",
        type=int,
        default=20,
        help="or else print so many rows of it",
    )


def build_parser(
    modules: Sequence[ModuleType] = JOB_MODULES,
    program: str = "wardline",
    about: str = DESCRIPTION,
) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job, using the job's docstring as help text."""
    parser = argparse.ArgumentParser(prog=program, description=about)
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in discover_jobs(modules).items():
        doc = inspect.getdoc(job).replace("``", "")
        _add_options(
            subparsers.add_parser(
                name, help=doc.splitlines()[0].replace("%", "%%"), description=doc
            ),
            job,
        )
    return parser


def main(
    argv: Sequence[str] | None = None,
    modules: Sequence[ModuleType] = JOB_MODULES,
    program: str = "wardline",
    about: str = DESCRIPTION,
) -> int:
    """Run the job selected on the command line and return the exit code."""
    options = vars(build_parser(modules, program, about).parse_args(argv))
    job_name, sort_column, save_path, num_rows = map(
        options.pop, ("job", "highest", "save", "show")
    )
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("wardline").setLevel(logging.INFO)
    try:
        result_df = discover_jobs(modules)[job_name](build_session(), **options)
    except (FileNotFoundError, ValueError) as error:
        log.error("%s", error)
        return 1
    if sort_column:
        result_df = result_df.sort(sort_column, ascending=False)
    if save_path:
        result_df.write.parquet(save_path)
    else:
        result_df.show(num_rows, truncate=60)
    return 0
