"""Command-line interface for running lake jobs, SQL against a layer, and named queries."""

import logging
from collections.abc import Sequence

from hearthlake.cli.arguments import build_parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command. Job failures propagate, so the process exits with a non-zero status."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("hearthlake").setLevel(logging.INFO)
    args.run(args)
