import sys

from patronage.llm.cli import main

sys.exit(main())
