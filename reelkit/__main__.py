"""Entry point for ``python -m reelkit`` and for ``spark-submit``."""

from reelkit.cli import main

if __name__ == "__main__":
    main()
