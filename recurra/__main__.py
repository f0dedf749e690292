"""CLI entry point for `python -m recurra` and `spark-submit recurra/__main__.py`."""

from recurra.cli import main

main()
