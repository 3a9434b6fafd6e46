"""Entry point for `python -m assaylake` and for spark-submit."""

from assaylake.cli import main

main()
