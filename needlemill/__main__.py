"""Entry point for ``python -m needlemill`` and for ``spark-submit``."""

import sys

from needlemill.cli import main

if __name__ == "__main__":
    sys.exit(main())
