"""Entry point for ``python -m roomtally`` and ``spark-submit``."""

import sys

from roomtally.cli import main

if __name__ == "__main__":
    sys.exit(main())
