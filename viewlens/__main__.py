"""Entry point for ``python -m viewlens`` and ``spark-submit``."""

from viewlens.cli import main

main()
