"""Entry point for ``python -m docloom``, also usable as the ``spark-submit`` application file."""

import sys

from docloom.cli import main

sys.exit(main())
