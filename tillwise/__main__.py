"""Entry point for ``python -m tillwise`` and ``spark-submit``."""

import sys

from tillwise.cli import main

sys.exit(main())
