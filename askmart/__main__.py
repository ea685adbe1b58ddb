"""CLI entry point for ``python -m askmart`` and ``spark-submit``."""

import sys

from askmart.cli import main

if __name__ == "__main__":
    sys.exit(main())
