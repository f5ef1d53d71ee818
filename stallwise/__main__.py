"""Entry point for ``python -m stallwise`` and ``spark-submit``."""

import sys

from stallwise.cli import main

if __name__ == "__main__":
    sys.exit(main())
