"""CLI entry point for ``python -m feedwright`` and ``spark-submit``."""

import sys

from feedwright.cli import main

if __name__ == "__main__":
    sys.exit(main())
