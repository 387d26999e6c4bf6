"""CLI entry point for ``python -m tillwork`` and ``spark-submit tillwork/__main__.py``."""

from tillwork.cli import main

main()
