"""The ``farelake`` command-line interface."""

import logging
from collections.abc import Sequence

from farelake.cli.options import build_parser
from farelake.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    """Parse ``argv`` (default: ``sys.argv[1:]``) and run the selected subcommand."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    logging.getLogger("farelake").setLevel(logging.INFO)
    args.command(build_session(args.master, dict(args.conf)), args)
