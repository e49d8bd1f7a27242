"""Entry point for `python -m venuecast JOB ...` and spark-submit."""

import sys

from venuecast.cli import main

sys.exit(main())
