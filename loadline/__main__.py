"""Entry point for ``python -m loadline`` and ``spark-submit``."""

import sys

from loadline.cli import main

if __name__ == "__main__":
    sys.exit(main())
