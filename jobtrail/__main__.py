"""Entry point for `python -m jobtrail` and for spark-submit."""

from jobtrail.cli import main

main()
