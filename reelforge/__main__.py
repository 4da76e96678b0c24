"""Entry point for ``python -m reelforge`` and ``spark-submit``."""

from reelforge.cli import main

if __name__ == "__main__":
    main()
