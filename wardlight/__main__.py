"""CLI entry point for ``python -m wardlight`` and ``spark-submit``."""

import sys

from wardlight.cli import main

if __name__ == "__main__":
    sys.exit(main())
