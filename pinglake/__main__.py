"""CLI entry point for ``python -m pinglake`` and ``spark-submit``."""

from pinglake.cli import main

if __name__ == "__main__":
    main()
