"""Entry point for ``python -m tallyworks`` and ``spark-submit``."""

from tallyworks.cli import main

main()
