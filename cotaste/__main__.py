"""Entry point for `python -m cotaste` and `spark-submit`."""

import sys

from cotaste.cli import main

if __name__ == "__main__":
    sys.exit(main())
