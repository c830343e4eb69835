"""CLI entry point for ``python -m martforge`` and ``spark-submit``."""

import sys

from martforge.cli import main

if __name__ == "__main__":
    sys.exit(main())
