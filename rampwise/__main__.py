"""Entry point for ``python -m rampwise`` and for ``spark-submit``."""

import sys

from rampwise.cli import main

if __name__ == "__main__":
    sys.exit(main())
