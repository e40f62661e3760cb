"""Entry point for ``python -m wardspan`` and for spark-submit."""

import sys

from wardspan.cli import main

if __name__ == "__main__":
    sys.exit(main())
