"""CLI entry point. Run with ``python -m labstrata`` or pass this file to spark-submit."""

import sys

from labstrata.cli import main

if __name__ == "__main__":
    sys.exit(main())
