"""Entry point for `python -m ledgermart` and for spark-submit."""

import sys

from ledgermart.cli import main

if __name__ == "__main__":
    sys.exit(main())
