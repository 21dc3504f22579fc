"""Entry point for ``python -m wattmart`` and ``spark-submit``."""

import sys

from wattmart.cli import main

if __name__ == "__main__":
    sys.exit(main())
