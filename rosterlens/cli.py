"""Command-line interface to publish or refresh reports, build dashboard views, run named queries and locate outputs."""

from __future__ import annotations

import argparse
import inspect
import logging
import posixpath
from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame

from rosterlens.period import Period, parse_day
from rosterlens.plans.catalog import named_queries
from rosterlens.plans.inputs import PROGRAMME_PERIOD
from rosterlens.reports.runs import run_report
from rosterlens.reports.tables import dashboard_view
from rosterlens.schema import SITE_TYPES
from rosterlens.session import build_session
from rosterlens.sinks.editions import OutputVersionStore, list_version_stores
from rosterlens.sources.offices import default_offices, read_offices
from rosterlens.sources.tables import read_roster, stream_table
from rosterlens.sources.typed_records import read_typed_records
from rosterlens.sources.workbooks import read_sheet
from rosterlens.storage import list_names, write_table
from rosterlens.streaming.refresh import REFRESH, refresh_job

log = logging.getLogger(__name__)


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command. Invalid arguments or input exit with an error message instead of a stack trace."""
    parser = _build_parser()
    arguments = parser.parse_args(argv)
    logging.basicConfig(format="%(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    try:
        arguments.command(arguments)
    except (ValueError, AnalysisException) as error:
        parser.error(str(error))


def _cmd_report(arguments: argparse.Namespace) -> None:
    """Publish the batch report for one sheet, plus an HTML page if the input is a workbook."""
    period = _period(arguments)
    is_workbook = arguments.input.endswith(".xlsx")
    spark = build_session()
    run_report(
        (
            read_sheet(spark, arguments.input)
            if is_workbook
            else spark.read.parquet(arguments.input)
        ),
        _load_offices(arguments),
        OutputVersionStore(spark, arguments.output_dir, period),
        interactive=arguments.interactive,
        as_array=arguments.array,
        extra_columns=arguments.extra_columns,
        page_title=posixpath.basename(arguments.input) if is_workbook else None,
    )


def _cmd_view(arguments: argparse.Namespace) -> None:
    """Publish the dashboard view for the given filters. Unchanged records are parsed only once."""
    period = _period(arguments)
    spark = build_session()
    sites = read_typed_records(spark, arguments.input, arguments.output_dir)
    view = dashboard_view(
        sites,
        _load_offices(arguments),
        period.start,
        arguments.site_type,
        arguments.chosen,
    )
    with OutputVersionStore(
        spark, arguments.output_dir, period, "view"
    ).publishing() as outputs:
        for section, table in view.items():
            outputs.write_table(section, table)
    log.info("published %s", outputs.folder)


def _cmd_watch(arguments: argparse.Namespace) -> None:
    """Run continuously and republish the period's report whenever a newer snapshot of the sheet arrives."""
    period = _period(arguments)
    spark = build_session()
    data_dir = arguments.data
    version_store = OutputVersionStore(
        spark, arguments.output_dir, period, REFRESH, arguments.keep
    )
    read_snapshots = partial(read_roster, spark, data_dir, "snapshot_sites")
    snapshot_events = stream_table(spark, data_dir, "snapshots")
    offices = read_offices(spark, data_dir)
    refresh_job(
        snapshot_events, read_snapshots, offices, version_store, arguments.array
    ).run(arguments.every)


def _cmd_query(arguments: argparse.Namespace) -> None:
    """Run a named query on a data directory and show or write the result. Default dates derive from the run date."""
    query = named_queries()[arguments.name]
    parameters = inspect.signature(query).parameters
    cli_options = {
        name: getattr(arguments, name)
        for name in ("site_type", "chosen", "folder", "keep")
    }
    options = {name: value for name, value in cli_options.items() if value is not None}
    if "today" in parameters or (arguments.today and "period" not in parameters):
        options["today"] = arguments.today or date.today()
    if (
        "period" in parameters
        or arguments.start is not None
        or arguments.end is not None
    ):
        options["period"] = _period(arguments)
    if unsupported := options.keys() - parameters.keys():
        raise ValueError(f"{arguments.name} takes no {', '.join(sorted(unsupported))}")
    if (
        "period" in options
        and parameters["period"].default == PROGRAMME_PERIOD
        and arguments.start is None
    ):
        options["period"] = Period(PROGRAMME_PERIOD.start, options["period"].end)
    result = query(build_session(), arguments.data, **options)
    if arguments.result:
        write_table(result, arguments.result)
    else:
        result.show()


def _cmd_locate(arguments: argparse.Namespace) -> None:
    """Print the directory of a published output."""
    version_store = OutputVersionStore(
        build_session(), arguments.output_dir, _period(arguments), arguments.job
    )
    if (version := version_store.published()) is None:
        raise ValueError(
            f"{arguments.job} has published nothing for {version_store.period.key}"
        )
    if arguments.output not in (
        names := sorted(list_names(version_store.spark, version.outputs.folder))
    ):
        raise ValueError(f"the published outputs are {', '.join(names)}")
    print(version.outputs.path(arguments.output))


def _cmd_expired(arguments: argparse.Namespace) -> None:
    """Print the directories of output versions superseded by newer ones. Nothing is deleted."""
    spark = build_session()
    for job in sorted(list_names(spark, f"{arguments.output_dir}/published")):
        for version_store in list_version_stores(
            spark, arguments.output_dir, job, arguments.keep
        ):
            for version in version_store.expired():
                print(version.outputs.folder)


def _cmd_list(_arguments: argparse.Namespace) -> None:
    """List the named queries."""
    for name, query in named_queries().items():
        print(f"{name:32}{inspect.getdoc(query).splitlines()[0]}")


def _period(arguments: argparse.Namespace) -> Period:
    return Period.from_arguments(arguments.start, arguments.end, arguments.today)


def _load_offices(arguments: argparse.Namespace) -> DataFrame:
    spark = build_session()
    return (
        spark.read.parquet(arguments.colors)
        if arguments.colors
        else default_offices(spark)
    )


def _build_parser() -> argparse.ArgumentParser:
    period = argparse.ArgumentParser(add_help=False)
    period.add_argument(
        "--start",
        help="first day as year-month-day (default: of the last closed quarter)",
    )
    period.add_argument(
        "--end",
        help="last day, which only labels outputs (default: of the last closed quarter)",
    )
    period.add_argument(
        "--today", type=parse_day, help="the run date, in place of the clock's"
    )

    filters = argparse.ArgumentParser(add_help=False)
    filters.add_argument(
        "--offices",
        dest="chosen",
        nargs="*",
        metavar="OFFICE",
        help="the offices on the map",
    )

    outputs = argparse.ArgumentParser(add_help=False)
    outputs.add_argument(
        "--output-dir",
        required=True,
        help="folder that holds the outputs of all periods",
    )

    colors = argparse.ArgumentParser(add_help=False)
    colors.add_argument(
        "--colors",
        help="Parquet table of office and color, in place of the built-in one",
    )

    parser = argparse.ArgumentParser(prog="rosterlens", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, handler, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, parents=parents, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(command=handler)
        return subparser

    report = add_command("report", _cmd_report, period, outputs, colors)
    report.add_argument(
        "--input", required=True, help="an .xlsx file, or a Parquet table with a row_id"
    )
    report.add_argument(
        "--interactive", action="store_true", help="also build the dashboard's data"
    )
    report.add_argument(
        "--array", action="store_true", help="also write the records as one JSON array"
    )
    report.add_argument(
        "--extra-columns",
        action="store_true",
        help="export a Parquet table's unknown columns too",
    )

    view = add_command("view", _cmd_view, period, filters, outputs, colors)
    view.add_argument(
        "--input",
        required=True,
        help="JSON records: an export, a .parquet table or a .json array",
    )
    view.add_argument("--site-type", choices=SITE_TYPES, default="all")

    watch = add_command("watch", _cmd_watch, period, outputs)
    watch.add_argument(
        "--data",
        required=True,
        help="folder with the snapshots and snapshot_sites tables",
    )
    watch.add_argument(
        "--every",
        default="1 minute",
        help="how often to look for announcements (default: 1 minute)",
    )
    watch.add_argument(
        "--array", action="store_true", help="also write the records as one JSON array"
    )
    watch.add_argument(
        "--keep",
        type=int,
        help="how many of the editions that this run publishes to retain",
    )

    query = add_command("query", _cmd_query, period, filters)
    query.add_argument("name", choices=named_queries(), metavar="NAME")
    query.add_argument("--data", required=True, help="folder of Parquet tables")
    query.add_argument("--site-type", choices=SITE_TYPES)
    query.add_argument("--folder", help="where the job keeps its outputs and state")
    query.add_argument(
        "--keep",
        type=int,
        help="how many of the editions that this run publishes to retain",
    )
    query.add_argument(
        "--result",
        help="new Parquet path for the result (default: show its first rows)",
    )

    locate = add_command("locate", _cmd_locate, period, outputs)
    locate.add_argument(
        "output", metavar="OUTPUT", help="such as summary_csv or records"
    )
    locate.add_argument(
        "--job", default="report", help="such as report, view, refresh or quarterly"
    )

    expired = add_command("expired", _cmd_expired, outputs)
    expired.add_argument(
        "--keep",
        type=int,
        default=1,
        help="editions to retain per job and period (default: 1)",
    )

    add_command("list", _cmd_list)
    return parser
