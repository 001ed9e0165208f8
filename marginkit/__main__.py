"""Entry point for `python -m marginkit` and spark-submit."""

import sys

from marginkit.cli import main

if __name__ == "__main__":
    sys.exit(main())
