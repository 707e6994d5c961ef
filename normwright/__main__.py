"""CLI entry point for `python -m normwright` and `spark-submit`."""

import sys

from normwright.cli import main

if __name__ == "__main__":
    sys.exit(main())
