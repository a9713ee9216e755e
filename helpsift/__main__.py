"""Entry point for ``python -m helpsift`` and for ``spark-submit``."""

import sys

from helpsift.cli import main

if __name__ == "__main__":
    sys.exit(main())
