"""Entry point for spark-submit. Accepts the same arguments as ``python -m patronage``."""

import sys

from patronage.cli.main import main

if __name__ == "__main__":
    sys.exit(main())
