"""Entry point for the ``cartlens`` CLI. Also runs via ``python -m cartlens`` or ``spark-submit``."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from cartlens.jobs import (
    analysis,
    csv_check,
    delivery,
    live,
    localized_tables,
    statistics,
)
from cartlens.session import job_session

COMMANDS = {
    "statistics": statistics,
    "localized-tables": localized_tables,
    "check-csv": csv_check,
    "load-delivery": delivery,
    "analyze": analysis,
    "stream": live,
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run a subcommand using ``spark`` if provided, or a session scoped to the command otherwise."""
    parser = argparse.ArgumentParser(
        prog="cartlens",
        description="Analytics for the behaviour log of an online shop.",
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    for name, job in COMMANDS.items():
        job.add_options(
            subparsers.add_parser(name, help=job.__doc__, description=job.__doc__)
        )
    options = parser.parse_args(argv)
    use_hive = options.command == "statistics" and statistics.needs_hive(options)
    with job_session(f"cartlens {options.command}", spark, hive=use_hive) as session:
        COMMANDS[options.command].execute(session, options)


if __name__ == "__main__":
    main()
