"""CLI entry point for ``python -m stagewise`` and ``spark-submit``."""

import sys

from stagewise.cli import main

if __name__ == "__main__":
    sys.exit(main())
