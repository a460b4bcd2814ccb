import sys

from patronage.cli.main import main

sys.exit(main())
