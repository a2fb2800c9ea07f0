"""CLI entry point for ``python -m paygauge`` and ``spark-submit paygauge/__main__.py``."""

import sys

from paygauge.cli import main

if __name__ == "__main__":
    sys.exit(main())
