"""Command line: run the enrollment job, retract reports, extract sheet rows or compute a report."""

import argparse
import inspect
from collections.abc import Callable, Sequence
from importlib import import_module

from pyspark.sql import DataFrame

from rollbook.functions.periods import YearWindow
from rollbook.plans.extract import extract_workbooks
from rollbook.plans.gold import DEFAULT_GOLD, Gold
from rollbook.plans.job import retract_reports, run_job
from rollbook.plans.status import reconcile_layers, rule_failures, table_summary
from rollbook.session import build_session
from rollbook.sources.reports import read_rules
from rollbook.sources.tables import SHEET_ROWS
from rollbook.sources.workbooks import stream_workbook_rows

REPORT_PACKAGES = ("plans", "streaming", "quality", "trends", "identity", "estimates")
STREAM_SOURCES = {"workbooks": stream_workbook_rows, "rows": SHEET_ROWS.stream}

# Maps each CLI option to the report parameters that can receive it.
_REPORT_OPTIONS = {"years": {"window", "gold"}, "top": {"gold"}, "target": {"target"}}


def discover_reports() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions of each package's `queries` module, keyed by name."""
    modules = [
        import_module(f"rollbook.{package}.queries") for package in REPORT_PACKAGES
    ]
    return {
        name: report
        for module in modules
        for name, report in inspect.getmembers(module, inspect.isfunction)
        if report.__module__ == module.__name__ and not name.startswith("_")
    }


def main(argv: Sequence[str] | None = None) -> None:
    arguments = _build_parser().parse_args(argv)
    arguments.command(arguments)


def _run(arguments: argparse.Namespace) -> None:
    gold = _build_gold(arguments)
    spark = build_session()
    rules = read_rules(spark, arguments.rules) if arguments.rules else None
    warehouse = run_job(
        spark,
        arguments.landing,
        arguments.target,
        source=STREAM_SOURCES[arguments.source],
        gold=[gold],
        database=arguments.database,
        full_refresh=arguments.full_refresh,
        rules=rules,
    )
    print(f"Database {warehouse.database} at {warehouse.location}")
    table_summary(warehouse, gold).show(truncate=False)
    if rules:
        rule_failures(warehouse, list(rules), gold).orderBy("year").show(n=1000)
    if arguments.reconcile:
        reconcile_layers(warehouse, gold).orderBy("year").show(n=1000)


def _retract(arguments: argparse.Namespace) -> None:
    gold = _build_gold(arguments)
    spark = build_session()
    warehouse = retract_reports(
        spark,
        arguments.target,
        arguments.paths,
        gold=[gold],
        database=arguments.database,
        rules=read_rules(spark, arguments.rules) if arguments.rules else None,
    )
    table_summary(warehouse, gold).show(truncate=False)


def _extract(arguments: argparse.Namespace) -> None:
    extract_workbooks(build_session(), arguments.landing, arguments.data_dir)


def _report(arguments: argparse.Namespace) -> None:
    report = discover_reports()[arguments.name]
    parameters = inspect.signature(report).parameters.keys()
    for option, option_parameters in _REPORT_OPTIONS.items():
        if (
            getattr(arguments, option) is not None
            and not option_parameters & parameters
        ):
            raise SystemExit(f"{arguments.name} takes no --{option}")
    gold = _build_gold(arguments)
    values = {"window": gold.window, "gold": gold, "target": arguments.target}
    options = {name: values[name] for name in values.keys() & parameters}
    result = report(build_session(), arguments.data_dir, **options)
    if arguments.output:
        result.write.parquet(arguments.output)
    else:
        result.show(truncate=60)


def _list(_: argparse.Namespace) -> None:
    for name, report in discover_reports().items():
        print(f"{name}: {inspect.getdoc(report).splitlines()[0]}")


def _build_gold(arguments: argparse.Namespace) -> Gold:
    try:
        window = (
            YearWindow(*arguments.years) if arguments.years else DEFAULT_GOLD.window
        )
        return Gold(
            window, DEFAULT_GOLD.top if arguments.top is None else arguments.top
        )
    except ValueError as error:
        raise SystemExit(str(error)) from error


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="rollbook", description=__doc__)
    commands = parser.add_subparsers(required=True)

    scope = argparse.ArgumentParser(add_help=False)
    scope.add_argument(
        "--years", nargs=2, type=int, metavar="YEAR", help="first and last year"
    )
    scope.add_argument("--top", type=int, help="length of the list of largest courses")

    load = argparse.ArgumentParser(add_help=False, parents=[scope])
    load.add_argument(
        "--database", help="the catalog database (default: named after the target)"
    )
    load.add_argument(
        "--rules",
        metavar="DATA_DIR",
        help="test rows against the standard rules, with the catalog and calendar in this folder",
    )

    run = commands.add_parser(
        "run", parents=[load], help="load new reports and refresh gold"
    )
    run.add_argument("landing", help="the folder in which reports arrive")
    run.add_argument("target", help="the folder for tables and checkpoints")
    run.add_argument(
        "--source",
        choices=STREAM_SOURCES,
        default="workbooks",
        help="'rows' reads report_rows.parquet in the landing folder instead of workbook files",
    )
    run.add_argument(
        "--full-refresh", action="store_true", help="rebuild from all files"
    )
    run.add_argument(
        "--reconcile", action="store_true", help="also compare the layers by year"
    )
    run.set_defaults(command=_run)

    retract = commands.add_parser(
        "retract", parents=[load], help="take reports out of the tables"
    )
    retract.add_argument("target", help="the folder for tables and checkpoints")
    retract.add_argument(
        "paths", nargs="+", help="values of source_file_path, as bronze has them"
    )
    retract.set_defaults(command=_retract)

    extract = commands.add_parser(
        "extract", help="archive new workbooks and their sheet rows"
    )
    extract.add_argument("landing", help="the folder in which workbooks arrive")
    extract.add_argument("data_dir", help="the folder of the tables that reports read")
    extract.set_defaults(command=_extract)

    report = commands.add_parser("report", parents=[scope], help="compute one report")
    report.add_argument(
        "name", choices=discover_reports(), metavar="name", help="see 'list'"
    )
    report.add_argument(
        "data_dir", help="the folder with report_rows.parquet and the other tables"
    )
    report.add_argument("--target", help="where a report that keeps tables stores them")
    report.add_argument(
        "--output", help="a new folder for the result (default: print some rows)"
    )
    report.set_defaults(command=_report)

    commands.add_parser("list", help="name all reports").set_defaults(command=_list)
    return parser
