"""Command-line entry point for the corpus jobs: ``python -m tillwise.llm --help``."""

import sys

from tillwise.cli import main

sys.exit(main(packages=["llm"]))
