"""Entry point for ``python -m cellarbook`` and ``spark-submit``."""

import sys

from cellarbook.cli import main

if __name__ == "__main__":
    sys.exit(main())
