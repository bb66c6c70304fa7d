"""Forecasting CLI: ``python -m shelfcast JOB SOURCE [--output FOLDER] [--set NAME=VALUE]``."""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.columns import STORE
from shelfcast.operators.panel import PanelSource
from shelfcast.operators.stored_panel import StoredPanel
from shelfcast.plans import (
    baselines,
    daily,
    embeddings,
    estimates,
    features,
    feed,
    forecasts,
    inputs,
    panels,
    planning,
    profiles,
    splits,
    study,
    tuning,
    weather,
)
from shelfcast.session import build_session
from shelfcast.sources.stored import StoredTable
from shelfcast.sources.tables import FILE_FORMATS, HOME_COUNTRY, Tables
from shelfcast.streaming import pages, sales, scoring

_MODULES = (
    *(feed, daily, weather, features, panels, profiles, estimates, splits, baselines),
    *(inputs, embeddings, forecasts, planning, tuning, study, sales, scoring, pages),
)

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in _MODULES
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__
    and not name.startswith("_")
    and list(inspect.signature(function).parameters)[:2] == ["spark", "source"]
}


def _assignment(text: str) -> tuple[str, object]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"{text!r} is not of the form NAME=VALUE")
    try:
        return name, json.loads(value)
    except json.JSONDecodeError:
        return name, value


def _build_parser() -> argparse.ArgumentParser:
    jobs = "\n".join(
        f"  {name}\n      {job.__doc__.splitlines()[0]}" for name, job in JOBS.items()
    )
    parser = argparse.ArgumentParser(
        prog="shelfcast",
        description="Run a demand forecasting job on Spark.",
        epilog=f"jobs:\n{jobs}",
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    repeatable = {"action": "append", "default": []}
    add = parser.add_argument
    add("job", choices=JOBS, metavar="JOB", help="one of the jobs listed below")
    add("source", metavar="SOURCE", help="the folder with the source tables")
    add("--output", help="the folder for the job's tables")
    add(
        "--format",
        choices=FILE_FORMATS,
        default="parquet",
        help="the format of the sources",
    )
    add("--store", type=int, help="use only this store; may be repeated", **repeatable)
    add("--country", default=HOME_COUNTRY, help="the place name of national holidays")
    add(
        "--path",
        type=_assignment,
        metavar="TABLE=PATH",
        help="a table kept elsewhere",
        **repeatable,
    )
    add("--weather-csv", help="exported weather files, or one file for all cities")
    add(
        "--panel",
        action="store_true",
        help="SOURCE holds a stored panel, for a model job",
    )
    add(
        "--set",
        type=_assignment,
        metavar="NAME=JSON",
        help="a parameter of the job",
        **repeatable,
    )
    add("--show", type=int, default=20, help="how many result rows to print")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job. If it does not write its own output, save the result to ``<output>/<job>``."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    job, job_kwargs = JOBS[args.job], dict(args.set)
    writes_output = "output" in inspect.signature(job).parameters
    if writes_output:
        job_kwargs["output"] = args.output
    try:
        inspect.signature(job).bind("spark", "source", **job_kwargs)
    except TypeError as error:
        parser.error(f"{args.job}: {error}")
    if args.panel and job.__annotations__["source"] != PanelSource:
        parser.error(f"{args.job} needs the source tables, not a panel")

    logging.basicConfig(format="%(message)s")
    logging.getLogger("shelfcast").setLevel(logging.INFO)
    spark = build_session()
    if args.panel:
        source = StoredPanel.load(spark, args.source)
        source = source.where(F.col(STORE).isin(args.store)) if args.store else source
    else:
        read_options = (args.format, args.store, args.country, dict(args.path))
        source = Tables(spark, args.source, *read_options, args.weather_csv)
    result = job(spark, source, **job_kwargs)
    if args.output and not writes_output:
        result = StoredTable(spark, f"{args.output}/{args.job}").replace(result)
    if args.show:
        result.show(args.show, truncate=False)
