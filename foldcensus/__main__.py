"""CLI entry point for ``python -m foldcensus`` and ``spark-submit``."""

from foldcensus.cli import main

if __name__ == "__main__":
    main()
