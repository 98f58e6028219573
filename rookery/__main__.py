"""CLI entry point for ``python -m rookery`` and ``spark-submit``."""

import sys

from rookery.cli import main

sys.exit(main())
