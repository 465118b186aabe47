"""CLI entry point for ``python -m rowmill`` and ``spark-submit``."""

import sys

from rowmill.cli import main

if __name__ == "__main__":
    sys.exit(main())
