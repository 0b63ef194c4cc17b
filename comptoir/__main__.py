"""Entry point for `python -m comptoir` and `spark-submit`."""

import sys

from comptoir.cli import main

if __name__ == "__main__":
    sys.exit(main())
