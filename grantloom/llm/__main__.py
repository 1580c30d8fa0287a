"""CLI entry point: ``python -m grantloom.llm <command> <location> [options]``."""

import sys

from grantloom.cli import commands_of, main
from grantloom.llm import queries

if __name__ == "__main__":
    sys.exit(main(offered=commands_of([queries])))
