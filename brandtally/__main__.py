"""CLI entry point for `python -m brandtally` and `spark-submit`."""

import sys

from brandtally.cli import main

sys.exit(main())
