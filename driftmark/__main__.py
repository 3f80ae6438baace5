"""Entry point for `python -m driftmark` and `spark-submit`."""

from driftmark.cli import main

main()
