"""Entry point for ``python -m graincast`` and ``spark-submit``."""

import sys

from graincast.cli import main

if __name__ == "__main__":
    sys.exit(main())
