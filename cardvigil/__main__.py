"""CLI entry point for ``python -m cardvigil`` and ``spark-submit``."""

from cardvigil.cli import main

main()
