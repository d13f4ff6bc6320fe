"""Entry point for ``python -m orderloom`` and for ``spark-submit``."""

import sys

from orderloom.cli import main

sys.exit(main())
