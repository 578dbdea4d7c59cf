"""CLI entry point for ``python -m botsieve`` and ``spark-submit``."""

import sys

from botsieve.cli import main

if __name__ == "__main__":
    sys.exit(main())
