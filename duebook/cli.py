"""The command line: one command per job, and four around them."""

from __future__ import annotations

import inspect
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Sequence
from datetime import date

from duebook.jobs import JOBS, TOPICS, Job, get_job_summary
from duebook.plans.monthly.models import MODELS
from duebook.plans.monthly.reports import ROWS_PER_FILE, publish_reports
from duebook.session import build_session
from duebook.settings import DEFAULTS, Markers, Settings
from duebook.sinks import Warehouse
from duebook.sinks.database import export_tables
from duebook.sources import BUILD_SOURCES
from duebook.sources.database import CONNECTIONS, extract_tables

# How the text of an option becomes a job's parameter, by the parameter's annotation.
ARGUMENT_TYPES = {"int": int, "date | None": date.fromisoformat}


def main(argv: Sequence[str] | None = None) -> None:
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("duebook").setLevel(logging.INFO)
    arguments.action(arguments)


def _list(arguments: Namespace) -> None:
    for topic, jobs in TOPICS.items():
        print(
            topic,
            *(f"  {job.__name__:30}{get_job_summary(job)}" for job in jobs),
            sep="\n",
        )


def _extract(arguments: Namespace) -> None:
    names = {table: table for table in BUILD_SOURCES} | dict(arguments.table)
    extract_tables(
        build_session(),
        _get_jdbc_options(arguments),
        names,
        arguments.to,
        arguments.connections,
    )


def _export(arguments: Namespace) -> None:
    warehouse = Warehouse(build_session(), Settings(warehouse=arguments.warehouse))
    tables = [(MODELS[name].layer, name) for name in arguments.table or MODELS]
    export_tables(
        warehouse, _get_jdbc_options(arguments), tables, arguments.connections
    )


def _publish(arguments: Namespace) -> None:
    warehouse = Warehouse(
        build_session(),
        Settings(warehouse=arguments.warehouse, reports=arguments.reports),
    )
    publish_reports(warehouse, arguments.rows_per_file).show()


def _run(arguments: Namespace) -> None:
    job = JOBS[arguments.command]
    settings = Settings(
        client_id=arguments.client,
        attribute_type=arguments.attribute_type,
        as_of=arguments.as_of,
        warehouse=arguments.warehouse,
        reports=arguments.reports,
        markers=Markers(
            ignore_case=arguments.ignore_case, read_unmarked=arguments.read_unmarked
        ),
        poll_every=arguments.poll_every,
    )
    own = {
        parameter.name: getattr(arguments, parameter.name)
        for parameter in _get_job_parameters(job)
    }
    result = job(build_session(), arguments.source, settings, **own)
    if arguments.output:
        result.write.parquet(arguments.output)
    else:
        result.show(truncate=False)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="duebook", description="Any job that `list` names is a command as well."
    )
    commands = parser.add_subparsers(dest="command", metavar="COMMAND", required=True)
    commands.add_parser(
        "list", help="name every job and say what it does"
    ).set_defaults(action=_list)

    extract = commands.add_parser(
        "extract", help="copy the source tables from a database into a new folder"
    )
    extract.set_defaults(action=_extract)
    _add_database_options(extract)
    extract.add_argument("--to", required=True, metavar="FOLDER")
    extract.add_argument(
        "--table",
        metavar="SOURCE=NAME",
        type=_pair,
        action="append",
        default=[],
        help="its name in the database",
    )

    export = commands.add_parser(
        "export", help="copy the stored tables of the monthly build into a database"
    )
    export.set_defaults(action=_export)
    _add_database_options(export)
    export.add_argument("--warehouse", required=True, metavar="FOLDER")
    export.add_argument(
        "--table",
        choices=MODELS,
        metavar="NAME",
        action="append",
        help="all twelve by default",
    )

    publish = commands.add_parser(
        "publish", help="publish both reports from the fact as it is stored"
    )
    publish.set_defaults(action=_publish)
    publish.add_argument("--warehouse", required=True, metavar="FOLDER")
    publish.add_argument("--reports", metavar="FOLDER")
    publish.add_argument("--rows-per-file", type=int, default=ROWS_PER_FILE)

    for name, job in JOBS.items():
        _add_job_options(
            commands.add_parser(name, description=inspect.getdoc(job)), job
        )
    return parser


def _add_job_options(command: ArgumentParser, job: Job) -> None:
    command.set_defaults(action=_run)
    command.add_argument(
        "--source", required=True, metavar="FOLDER", help="where the source tables lie"
    )
    command.add_argument(
        "--warehouse",
        metavar="FOLDER",
        help="where tables are stored; without it, a trial run",
    )
    command.add_argument(
        "--reports",
        metavar="FOLDER",
        help="where reports go; under the warehouse by default",
    )
    command.add_argument(
        "--output",
        metavar="FOLDER",
        help="a new folder for the result, which is otherwise shown",
    )
    command.add_argument(
        "--as-of",
        type=date.fromisoformat,
        default=date.today(),
        help="today by default",
    )
    command.add_argument(
        "--client", type=_client, default=DEFAULTS.client_id, help="an id, or 'all'"
    )
    command.add_argument("--attribute-type", type=int, default=DEFAULTS.attribute_type)
    command.add_argument(
        "--ignore-case", action="store_true", help="match markers in any letter case"
    )
    command.add_argument(
        "--read-unmarked",
        action="store_true",
        help="read a field by position without its marker",
    )
    command.add_argument(
        "--poll-every",
        metavar="INTERVAL",
        help="keep a stream running, such as '5 minutes'",
    )
    for parameter in _get_job_parameters(job):
        option = "--" + parameter.name.replace("_", "-")
        command.add_argument(
            option, type=ARGUMENT_TYPES[parameter.annotation], default=parameter.default
        )


def _add_database_options(command: ArgumentParser) -> None:
    command.add_argument("--url", required=True, help="the database's JDBC URL")
    command.add_argument(
        "--connections",
        type=int,
        default=CONNECTIONS,
        help="how many are open at a time",
    )
    command.add_argument(
        "--option",
        metavar="KEY=VALUE",
        type=_pair,
        action="append",
        default=[],
        help="a JDBC option",
    )


def _get_jdbc_options(arguments: Namespace) -> dict[str, str]:
    return {"url": arguments.url, **dict(arguments.option)}


def _get_job_parameters(job: Job) -> list[inspect.Parameter]:
    """What a job takes beyond session, source and settings. Keyword-only parameters are for callers in Python."""
    parameters = list(inspect.signature(job).parameters.values())[3:]
    return [
        parameter
        for parameter in parameters
        if parameter.kind is not parameter.KEYWORD_ONLY
    ]


def _client(text: str) -> int | None:
    return None if text == "all" else int(text)


def _pair(text: str) -> tuple[str, str]:
    key, value = text.split("=", 1)
    return key, value
