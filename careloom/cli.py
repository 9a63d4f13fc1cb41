"""Command-line interface. See ``python -m careloom --help``."""

import argparse
from collections.abc import Sequence
from dataclasses import fields
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from careloom.jobs import get_accepted_options, discover_jobs
from careloom.plans.dockets import CARE, MOTHER_AND_CHILD, refresh_docket, table_sizes
from careloom.plans.uploads import EXPORTS_BY_NAME, upload_changes
from careloom.quality.validation import validate_care_docket
from careloom.refresh.cohorts import read_cohort
from careloom.refresh.covid_queue import drain_queue, enqueue_changed_patients
from careloom.refresh.incremental import refresh_extract
from careloom.session import create_session
from careloom.settings import Period, Settings
from careloom.sources.catalog import Sources
from careloom.sources.dump import load_obs_dump
from careloom.storage.warehouse import Warehouse

DOCKETS = {docket.name: docket for docket in (CARE, MOTHER_AND_CHILD)}
EXTRACTS = {
    extract.name: extract for docket in DOCKETS.values() for extract in docket.extracts
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command. Rows contain patient data, so they are printed only with ``--show``."""
    args = _build_parser().parse_args(argv)
    if args.command == "jobs":
        for name, job in discover_jobs().items():
            print(f"{name:30}{job.__doc__.splitlines()[0]}")
        return
    result = args.action(create_session(args.master), args)
    if args.show:
        result.show(args.show, truncate=False)
    print(f"{result.count()} rows")


def _run_job(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    job = discover_jobs()[args.job]
    warehouse = Warehouse(spark, args.target)
    accepted_options = get_accepted_options(job)
    options = {}
    if args.period:
        options["period"] = Period(*args.period)
    if args.cohort:
        options["persons"] = read_cohort(warehouse, args.cohort)
    if args.batch:
        options["batch"] = None if args.batch == "all" else int(args.batch)
    if args.on or args.off:
        options["switches"] = dict.fromkeys(args.on, True) | dict.fromkeys(
            args.off, False
        )
    if unsupported_options := options.keys() - accepted_options:
        raise SystemExit(
            f"{args.job} takes no {' or '.join(sorted(unsupported_options))}"
        )
    if "period" in accepted_options and not args.period:
        raise SystemExit(f"{args.job} needs --period")
    if "settings" in accepted_options:
        options["settings"] = _settings(args)
    if "target_dir" in accepted_options:
        return job(spark, args.source, target_dir=args.target, **options)
    return warehouse.table(args.job).publish(job(spark, args.source, **options))


def _refresh_docket(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    sources = Sources(spark, args.source)
    warehouse = Warehouse(spark, args.target)
    if args.name in EXTRACTS:
        return refresh_extract(EXTRACTS[args.name], sources, warehouse, _settings(args))
    refresh_docket(DOCKETS[args.name], sources, warehouse, _settings(args))
    return table_sizes(DOCKETS[args.name], warehouse)


def _process_covid_queue(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    sources = Sources(spark, args.source)
    warehouse = Warehouse(spark, args.target)
    if args.step == "fill":
        return enqueue_changed_patients(sources, warehouse)
    return drain_queue(sources, warehouse, _settings(args))


def _upload_changes(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    site_location = Sources(spark, args.source)["site_location"]
    return upload_changes(
        args.export, args.batch, Warehouse(spark, args.target), site_location
    )


def _validate(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return validate_care_docket(Warehouse(spark, args.target))


def _load_dump(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    loaded_table, quarantine_table = load_obs_dump(
        spark, args.source, Warehouse(spark, args.target)
    )
    print(f"{quarantine_table.read().count()} rows quarantined")
    return loaded_table.read()


def _settings(args: argparse.Namespace) -> Settings:
    if not args.as_of:
        raise SystemExit("Name the reporting month with --as-of")
    overrides = {
        field.name: getattr(args, field.name, None) for field in fields(Settings)
    }
    return Settings(
        **{name: value for name, value in overrides.items() if value is not None}
    )


def _build_parser() -> argparse.ArgumentParser:
    parse_date = date.fromisoformat
    common = argparse.ArgumentParser(add_help=False)
    common.add_argument("--source", required=True, help="the folder to read")
    common.add_argument(
        "--target", required=True, help="the warehouse folder to publish to"
    )
    common.add_argument("--master", help="where to run, such as local[*]")
    common.add_argument(
        "--show", type=int, metavar="ROWS", help="print some of the result"
    )
    common.add_argument("--as-of", type=parse_date, help="a day of the reporting month")
    common.add_argument(
        "--run-at", type=datetime.fromisoformat, help="the time stamped on rows"
    )
    common.add_argument(
        "--snapshot-month", type=parse_date, help="the month end that dates exits"
    )
    common.add_argument("--emr", help="the record system's name in the warehouse")
    common.add_argument("--project", help="the programme's name in the warehouse")

    parser = argparse.ArgumentParser(prog="careloom")
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("jobs", help="list the jobs")

    run = subparsers.add_parser(
        "run", parents=[common], help="run a job and publish its result"
    )
    run.add_argument("job", choices=discover_jobs(), metavar="JOB")
    run.add_argument("--period", type=parse_date, nargs=2, metavar=("START", "END"))
    run.add_argument(
        "--cohort", help="rebuild only the patients of this published cohort"
    )
    run.add_argument(
        "--batch", help="the number of the batch of sites to export, or 'all'"
    )
    run.add_argument(
        "--on", nargs="+", default=[], metavar="EXPORT", help="add to the pack"
    )
    run.add_argument(
        "--off", nargs="+", default=[], metavar="EXPORT", help="empty in the pack"
    )
    run.set_defaults(action=_run_job)

    refresh = subparsers.add_parser(
        "refresh", parents=[common], help="rebuild changed patients"
    )
    refresh.add_argument(
        "name", choices=[*DOCKETS, *EXTRACTS], metavar="DOCKET_OR_EXTRACT"
    )
    refresh.set_defaults(action=_refresh_docket)

    queue = subparsers.add_parser(
        "covid-queue", parents=[common], help="work the COVID queue"
    )
    queue.add_argument("step", choices=["fill", "drain"])
    queue.set_defaults(action=_process_covid_queue)

    upload = subparsers.add_parser(
        "upload", parents=[common], help="write an export's changes"
    )
    upload.add_argument("export", choices=EXPORTS_BY_NAME, metavar="EXPORT")
    upload.add_argument("--batch", type=int, required=True, help="the batch of sites")
    upload.set_defaults(action=_upload_changes)

    validate = subparsers.add_parser(
        "validate", parents=[common], help="check the stored extracts"
    )
    validate.set_defaults(action=_validate)

    load = subparsers.add_parser(
        "load-dump", parents=[common], help="load dumped observations"
    )
    load.set_defaults(action=_load_dump)
    return parser
