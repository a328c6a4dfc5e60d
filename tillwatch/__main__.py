"""Entry point for ``python -m tillwatch`` and ``spark-submit``."""

from tillwatch.cli import main

main()
