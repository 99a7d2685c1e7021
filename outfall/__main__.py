"""Run ``python -m outfall --help`` for the list of jobs."""

import sys

from outfall.cli import main

if __name__ == "__main__":
    sys.exit(main())
