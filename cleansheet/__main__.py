"""Entry point for ``python -m cleansheet`` and ``spark-submit``."""

import sys

from cleansheet.cli import main

if __name__ == "__main__":
    sys.exit(main())
