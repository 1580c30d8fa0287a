"""CLI entry point, also usable as the application file for ``spark-submit``."""

import sys

from grantloom.cli import main

if __name__ == "__main__":
    sys.exit(main())
