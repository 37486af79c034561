"""Run the trade jobs and queries from the command line."""

import argparse
import logging
from collections.abc import Sequence

from tapewick.cli import jobs, live, reports, upkeep
from tapewick.sources.table import VersionExpired

COMMANDS = (*jobs.COMMANDS, *upkeep.COMMANDS, *live.COMMANDS, *reports.COMMANDS)


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand for each job and report."""
    parser = argparse.ArgumentParser(prog="tapewick", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for command in COMMANDS:
        help_text = command.action.__doc__
        subparser = subparsers.add_parser(
            command.name, help=help_text, description=help_text
        )
        subparser.set_defaults(action=command.action)
        for name, kwargs in command.arguments:
            subparser.add_argument(name, **kwargs)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command. Invalid values are reported as usage errors, without a stack trace."""
    parser = build_parser()
    options = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tapewick").setLevel(logging.INFO)
    try:
        options.action(options)
    except (ValueError, VersionExpired) as error:
        parser.error(str(error))
