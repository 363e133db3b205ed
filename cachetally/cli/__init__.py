"""Store the access logs of caching web proxies in Spark tables, and report on them.

Arguments can also be read from a file, one per line, by naming it with a leading @.
"""

import logging
from argparse import ArgumentParser
from collections.abc import Sequence

from cachetally.cli import loading, reporting, upkeep
from cachetally.session import build_session
from cachetally.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)

DEFAULT_DATABASE = "proxy_log"


def build_parser() -> ArgumentParser:
    """Build the CLI parser, which sets `run` to the selected subcommand's handler."""
    common_parser = ArgumentParser(add_help=False)
    warehouse_group = common_parser.add_argument_group("warehouse and session")
    warehouse_group.add_argument(
        "--database", default=DEFAULT_DATABASE, help="default: %(default)s"
    )
    warehouse_group.add_argument(
        "--location", help="the database's folder, if the catalog doesn't know it"
    )
    warehouse_group.add_argument("--master", help="default: that of spark-submit")

    parser = ArgumentParser(
        prog="cachetally", description=__doc__, fromfile_prefix_chars="@"
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for command in (*loading.COMMANDS, *upkeep.COMMANDS, *reporting.COMMANDS):
        help_text = command.run.__doc__
        subparser = subparsers.add_parser(
            command.name, parents=[common_parser], help=help_text, description=help_text
        )
        for add_argument in command.arguments:
            add_argument(subparser)
        subparser.set_defaults(run=command.run)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected subcommand."""
    options = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("cachetally").setLevel(logging.INFO)
    warehouse = Warehouse(
        build_session(options.master), options.database, options.location
    )
    logger.info("database %s in %s", warehouse.database, warehouse.folder.uri)
    options.run(warehouse, options)
