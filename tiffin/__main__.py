"""CLI entry point for ``python -m tiffin`` and spark-submit."""

import sys

from tiffin.cli import main

if __name__ == "__main__":
    sys.exit(main())
