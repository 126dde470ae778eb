"""Entry point for ``python -m claimbook`` and ``spark-submit``."""

import sys

from claimbook.cli import main

sys.exit(main())
