"""CLI entry point for ``python -m folioguard``."""

import sys

from folioguard.cli import main

if __name__ == "__main__":
    sys.exit(main())
