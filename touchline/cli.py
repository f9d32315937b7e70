"""Command-line interface: ``python -m touchline JOB DATA_DIR [options]``."""

import argparse
import inspect
import logging
from collections.abc import Callable, Mapping, Sequence
from datetime import date, datetime
from pathlib import Path
from typing import Any

from pyspark.sql import DataFrame

from touchline.analysis import jobs as analysis
from touchline.form import jobs as form
from touchline.form import steps as form_steps
from touchline.ingest import jobs as ingest
from touchline.ingest import steps as ingest_steps
from touchline.models import jobs as models
from touchline.plans import jobs as plans
from touchline.plans import upkeep
from touchline.quality import jobs as quality
from touchline.reports import jobs as reports
from touchline.reports import steps as report_steps
from touchline.session import build_session
from touchline.sources.database import Database
from touchline.sources.site import DEFAULT_SITE, Site
from touchline.sources.tables import Source
from touchline.sources.warehouse import Warehouse
from touchline.streaming import jobs as streaming

MAX_DISPLAY_ROWS = 50

_INGESTED_HELP = (
    "read the tables that earlier jobs stored in the folder, not its *.parquet tables"
)

Job = Callable[..., DataFrame]


def _discover_jobs(*modules: Any) -> dict[str, Job]:
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function) and function.__module__ == module.__name__
    }


JOBS = _discover_jobs(
    plans, ingest, form, reports, quality, analysis, models, streaming
)
STEPS = _discover_jobs(ingest_steps, form_steps, report_steps)
COMMANDS = JOBS | _discover_jobs(upkeep) | STEPS


def _database(path: str) -> Database:
    """Read JDBC options from a file to keep passwords off the command line."""
    lines = (line.partition("=") for line in Path(path).read_text().splitlines())
    options = {
        key.strip(): value.strip() for key, separator, value in lines if separator
    }
    return Database(options.pop("url"), options)


# Explicit argparse settings for options that can't be inferred from the default value's type.
_OPTIONS: dict[str, dict[str, Any]] = {
    "output": {"required": True, "help": "the folder that holds the job's tables"},
    "as_of": {
        "type": datetime.fromisoformat,
        "help": "the time to look from; default: now",
    },
    "run_id": {"help": "repeat a stopped run's id to skip the tables it finished"},
    "strict": {
        "action": "store_true",
        "help": "fail instead of leaving rejected input out",
    },
    "report_only": {
        "action": "store_true",
        "help": "use the stored rosters as they are",
    },
    "mirror": {
        "action": "store_true",
        "help": "the folder holds one HTML file per page",
    },
    "seasons": {"type": int, "nargs": "+", "help": "rewrite only these seasons"},
    "database": {
        "type": _database,
        "required": True,
        "help": "a file of JDBC options, key=value",
    },
}


def build_parser(
    jobs: Mapping[str, Job] = COMMANDS, program: str = "touchline"
) -> argparse.ArgumentParser:
    """Build a parser with a subcommand for each job and options derived from its signature."""
    parser = argparse.ArgumentParser(
        prog=program, description="Run a job on a folder of tables."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in jobs.items():
        doc = inspect.getdoc(job) or ""
        subparser = subparsers.add_parser(
            name, help=doc.partition("\n")[0], description=doc
        )
        subparser.add_argument("input", help="the folder to read")
        subparser.add_argument(
            "--save", help="write the result to this new folder as Parquet"
        )
        _, source, *parameters = inspect.signature(job).parameters.values()
        if source.annotation == Source:
            subparser.add_argument(
                "--ingested", action="store_true", help=_INGESTED_HELP
            )
        for parameter in parameters:
            _add_option(subparser, parameter)
    return parser


def _add_option(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    flag = "--" + parameter.name.replace("_", "-")
    default_type = type(parameter.default)
    if parameter.name == "site":
        parser.add_argument(
            "--site", default=DEFAULT_SITE.address, help="default: %(default)s"
        )
        parser.add_argument(
            "--season", default=DEFAULT_SITE.season, help="default: %(default)s"
        )
    elif parameter.name in _OPTIONS:
        parser.add_argument(flag, **_OPTIONS[parameter.name])
    elif parameter.default is None:
        parser.add_argument(flag)
    else:
        converter = (
            default_type.fromisoformat
            if default_type in (date, datetime)
            else default_type
        )
        parser.add_argument(
            flag, type=converter, default=parameter.default, help="default: %(default)s"
        )


def main(
    argv: Sequence[str] | None = None,
    jobs: Mapping[str, Job] = COMMANDS,
    program: str = "touchline",
) -> None:
    options = vars(build_parser(jobs, program).parse_args(argv))
    job_name, input_dir, save_path = (
        options.pop(name) for name in ("job", "input", "save")
    )
    if "site" in options:
        options["site"] = Site(options["site"], options.pop("season"))
    if "as_of" in options:
        options["as_of"] = options["as_of"] or datetime.now()

    logging.basicConfig(format="%(name)s: %(message)s")
    logging.getLogger("touchline").setLevel(logging.INFO)
    spark = build_session()
    source = (
        Warehouse(spark, input_dir) if options.pop("ingested", False) else input_dir
    )
    result = jobs[job_name](spark, source, **options)
    if save_path:
        result.write.parquet(save_path)
    else:
        sort_columns = [name for name in ("league", "place") if name in result.columns]
        (result.orderBy(sort_columns) if "place" in sort_columns else result).show(
            MAX_DISPLAY_ROWS, truncate=False
        )
