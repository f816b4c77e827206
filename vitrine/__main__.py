"""Entry point for `python -m vitrine` and for spark-submit."""

import sys

from vitrine.cli import main

sys.exit(main())
