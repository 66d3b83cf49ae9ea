"""CLI entry point for ``python -m reelhouse`` and ``spark-submit``."""

from reelhouse.cli import main

if __name__ == "__main__":
    main()
