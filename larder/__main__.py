"""Run a job from the command line: ``python -m larder finance daily_run --source-dir ... --lake-dir ...``."""

from __future__ import annotations

import argparse
import inspect
import logging
import tomllib
from collections.abc import Callable, Iterator, Sequence
from datetime import date, datetime
from pathlib import Path
from types import ModuleType

from pyspark.sql import DataFrame

from larder.finance import jobs as finance
from larder.governance import jobs as governance
from larder.marketing import jobs as marketing
from larder.personnel import jobs as personnel
from larder.plans import company
from larder.plans.domain import StepFailed
from larder.session import build_session
from larder.sources import exports
from larder.sources.jdbc import Database

DOMAINS = {
    "finance": finance,
    "marketing": marketing,
    "personnel": personnel,
    "governance": governance,
    "company": company,
    "exports": exports,
}


def _database(settings_file: str) -> Database:
    """Load ``url`` and ``options`` from a TOML file, which keeps passwords off the command line."""
    return Database(**tomllib.loads(Path(settings_file).read_text(encoding="utf-8")))


# Maps each type annotation supported as a CLI option to its parser.
_OPTION_TYPES = {
    "str": str,
    "str | None": str,
    "int": int,
    "date": date.fromisoformat,
    "datetime": datetime.fromisoformat,
    "Sequence[str]": lambda names: names.split(","),
    "Database | None": _database,
    "DataFrame": lambda path: build_session().read.parquet(path),
}


def _discover_jobs(module: ModuleType) -> Iterator[Callable[..., DataFrame]]:
    """Yield public functions defined in ``module`` that take ``source_dir`` or ``lake_dir`` and return a DataFrame."""
    for name, function in inspect.getmembers(module, inspect.isfunction):
        signature = inspect.signature(function)
        is_local_public = (
            function.__module__ == module.__name__ and not name.startswith("_")
        )
        dir_params = {"source_dir", "lake_dir"} & set(signature.parameters)
        if (
            is_local_public
            and dir_params
            and signature.return_annotation == "DataFrame"
        ):
            yield function


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job, using its parameters as options and its docstring as help."""
    parser = argparse.ArgumentParser(
        prog="larder", description="Run a job and show the first rows of its result."
    )
    areas = parser.add_subparsers(required=True, metavar="area")
    for area, module in DOMAINS.items():
        commands = areas.add_parser(
            area, help=_docstring_summary(module)
        ).add_subparsers(required=True, metavar="job")
        for job in _discover_jobs(module):
            command = commands.add_parser(
                job.__name__,
                help=_docstring_summary(job),
                description=inspect.getdoc(job),
            )
            command.set_defaults(job=job)
            command.add_argument(
                "--show", type=int, default=60, help="rows to print (default: 60)"
            )
            for name, parameter in inspect.signature(job).parameters.items():
                if parameter.annotation in _OPTION_TYPES:
                    # Scheduled runs require an explicit as_of, or they would always report on the default date.
                    required = parameter.default is parameter.empty or (
                        job.__name__,
                        name,
                    ) == ("daily_run", "as_of")
                    command.add_argument(
                        f"--{name.replace('_', '-')}",
                        type=_OPTION_TYPES[parameter.annotation],
                        required=required,
                        default=argparse.SUPPRESS,
                        help=None if required else f"default: {parameter.default}",
                    )
    return parser


def _docstring_summary(obj: object) -> str:
    return inspect.getdoc(obj).splitlines()[0]


def main(argv: Sequence[str] | None = None) -> None:
    options = vars(build_parser().parse_args(argv))
    job = options.pop("job")
    rows_to_show = options.pop("show")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("larder").setLevel(logging.INFO)
    if "strict" in inspect.signature(job).parameters:
        options["strict"] = True
    try:
        result = job(build_session(), **options)
    except StepFailed as exc:
        raise SystemExit(str(exc)) from exc
    result.show(rows_to_show, truncate=False)
    is_run_report = {"tabela", "status", "registros"} <= set(
        result.columns
    ) and "published" not in result.columns
    if is_run_report and not result.filter("status <> 'ok'").isEmpty():
        raise SystemExit("not every table was stored; see the statuses above")


if __name__ == "__main__":
    main()
