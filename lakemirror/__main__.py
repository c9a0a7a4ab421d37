"""Entry point for ``python -m`` and ``spark-submit``."""

import sys

from lakemirror.cli import main

sys.exit(main())
