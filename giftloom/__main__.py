"""Entry point for ``python -m giftloom`` and for ``spark-submit``."""

import sys

from giftloom.cli import main

if __name__ == "__main__":
    sys.exit(main())
