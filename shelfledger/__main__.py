"""Entry point for `python -m shelfledger` and spark-submit."""

import sys

from shelfledger.cli import main

if __name__ == "__main__":
    sys.exit(main())
