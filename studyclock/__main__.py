"""The entry point for `python -m studyclock` and for spark-submit."""

import sys

from studyclock.cli import main

if __name__ == "__main__":
    sys.exit(main())
