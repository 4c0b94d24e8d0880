"""CLI entry point for ``python -m inclina`` and ``spark-submit``."""

from inclina.cli import main

main()
