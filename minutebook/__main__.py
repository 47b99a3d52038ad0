"""Entry point for `python -m minutebook` and spark-submit."""

import sys

from minutebook.cli import main

if __name__ == "__main__":
    sys.exit(main())
