"""Entry point for ``python -m curbcast``; can also be passed to ``spark-submit``."""

import sys

from curbcast.cli import main

sys.exit(main())
