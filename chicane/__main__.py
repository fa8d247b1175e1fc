"""Entry point for ``python -m chicane`` and ``spark-submit``."""

import sys

from chicane.cli import main

if __name__ == "__main__":
    sys.exit(main())
