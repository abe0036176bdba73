import sys

from starlens.cli import main

sys.exit(main())
