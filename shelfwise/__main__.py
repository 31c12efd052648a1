"""Run a job: ``python -m shelfwise --help``, or pass this file to ``spark-submit``."""

import sys

from shelfwise.cli import main

sys.exit(main())
