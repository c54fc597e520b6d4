"""Entry point for `python -m plantflow` and for spark-submit."""

import sys

from plantflow.cli import main

if __name__ == "__main__":
    sys.exit(main())
