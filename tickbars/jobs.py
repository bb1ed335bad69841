"""The jobs as commands, for a scheduler or ``spark-submit``.

    python -m tickbars.jobs bronze /raw/csv /tables/bronze
    spark-submit --py-files tickbars.zip tickbars/jobs.py silver /raw/json /tables/silver

A tick log is the path of a folder, or ``kafka:TOPIC`` with the broker's settings given as
``--option kafka.bootstrap.servers=HOST:PORT`` and so on.
"""

from __future__ import annotations

import argparse
import logging
from collections.abc import Sequence

from pyspark.sql import SparkSession

from tickbars import schemas
from tickbars.plans import bronze, quotes, silver
from tickbars.session import build_session, use_utc
from tickbars.sources.quotes import read_quote_responses
from tickbars.sources.tick_log import read_tick_log
from tickbars.streaming.quotes import publish_quote_stream
from tickbars.streaming.ticks import run_moving_average_stream

log = logging.getLogger(__name__)


def _log_place(args: argparse.Namespace) -> dict:
    """The log's folder or topic, its transport and options."""
    kafka = args.log.startswith("kafka:")
    return {"path": None if kafka else args.log, "topic": args.log[len("kafka:"):] if kafka else schemas.TICK_TOPIC,
            "transport": "kafka" if kafka else "files", "options": dict(args.option)}


def load_bronze(spark: SparkSession, args: argparse.Namespace) -> None:
    """Append the raw CSV bar files to the bronze table."""
    bronze.run_bronze(spark, args.source, args.table)


def compact_bronze(spark: SparkSession, args: argparse.Namespace) -> None:
    """Rewrite the bronze table as fewer, larger files."""
    bronze.compact_bronze(spark, args.table)


def build_silver(spark: SparkSession, args: argparse.Namespace) -> None:
    """Recompute the silver table from all raw JSON bar files."""
    silver.run_silver(spark, args.source, args.table)


def publish(spark: SparkSession, args: argparse.Namespace) -> None:
    """Publish landed quote responses to the tick log."""
    place = _log_place(args)
    path = place.pop("path")
    responses = read_quote_responses(spark, args.responses, tickers=args.ticker, streaming=bool(args.checkpoint))
    if args.checkpoint:
        publish_quote_stream(responses, path, args.checkpoint, **place)
    else:
        log.info("%d failed quotes skipped", quotes.publish_quotes(responses, path, **place))


def average(spark: SparkSession, args: argparse.Namespace) -> None:
    """Append the moving averages that closed since the last run to CSV files."""
    run_moving_average_stream(read_tick_log(spark, streaming=True, **_log_place(args)), args.out, args.checkpoint,
                              skip_fast_clocks=args.skip_fast_clocks)


def _setting(text: str) -> tuple[str, str]:
    name, found, value = text.partition("=")
    if not (name and found):
        raise argparse.ArgumentTypeError(f"{text!r} is not NAME=VALUE")
    return name, value


def parser() -> argparse.ArgumentParser:
    top = argparse.ArgumentParser(prog="tickbars.jobs", description="Run one job of the price feeds.")
    jobs = top.add_subparsers(dest="job", required=True)

    def job(name: str, run, *places: str) -> argparse.ArgumentParser:
        added = jobs.add_parser(name, help=run.__doc__, description=run.__doc__)
        added.set_defaults(run=run)
        for place in places:
            added.add_argument(place)
        return added

    job("bronze", load_bronze, "source", "table")
    job("compact-bronze", compact_bronze, "table")
    job("silver", build_silver, "source", "table")
    sent = job("publish", publish, "responses", "log")
    sent.add_argument("--checkpoint", help="publish only what arrived since the last run with this folder")
    sent.add_argument("--ticker", action="append", help="publish only this ticker (may be repeated)")
    averaged = job("average", average, "log", "out", "checkpoint")
    averaged.add_argument("--skip-fast-clocks", action="store_true", help="leave out ticks stamped later than the log accepted them")
    for command in (sent, averaged):
        command.add_argument("--option", action="append", default=[], type=_setting, metavar="NAME=VALUE", help="a setting of the log's connector")
    return top


def main(arguments: Sequence[str] | None = None) -> None:
    """Parse the command line and run its job in the active or a new session."""
    args = parser().parse_args(arguments)
    args.run(use_utc(build_session(f"tickbars {args.job}")), args)


if __name__ == "__main__":
    logging.basicConfig(level=logging.INFO)
    main()
