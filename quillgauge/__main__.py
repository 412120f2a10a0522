"""Entry point for `python -m quillgauge` and spark-submit."""

import sys

from quillgauge.cli import main

sys.exit(main())
