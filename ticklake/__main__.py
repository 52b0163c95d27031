"""``python -m ticklake``: see :mod:`ticklake.plans.cli`."""

import sys

from ticklake.plans.cli import main

sys.exit(main())
