"""Entry point for ``python -m tabsift`` and for ``spark-submit``."""

import sys

from tabsift.cli import main

if __name__ == "__main__":
    sys.exit(main())
