"""The entry point for ``python -m tradeyard`` and ``spark-submit``."""

import sys

from tradeyard.cli import main

if __name__ == "__main__":
    sys.exit(main())
