"""Entry point for ``python -m rulesieve`` and ``spark-submit rulesieve/__main__.py``."""

import sys

from rulesieve.cli import main

sys.exit(main())
