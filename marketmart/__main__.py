"""CLI entry point: ``python -m marketmart`` or ``spark-submit marketmart/__main__.py``."""

import sys

from marketmart.cli import main

if __name__ == "__main__":
    sys.exit(main())
