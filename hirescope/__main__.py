"""Entry point for `python -m hirescope` and for `spark-submit`."""

import sys

from hirescope.cli import main

if __name__ == "__main__":
    sys.exit(main())
