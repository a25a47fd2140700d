"""CLI entry point: run `python -m smeltery --help`, or pass this file to spark-submit."""

import sys

from smeltery.cli import main

if __name__ == "__main__":
    sys.exit(main())
