"""Command-line entry point: ``python -m oddsmill.llm JOB ...``."""

from oddsmill import llm
from oddsmill.cli import build_parser, main
from oddsmill.llm.queries import JOBS

main(parser=build_parser(JOBS, llm))
