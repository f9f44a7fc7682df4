"""Entry point for ``python -m sidelined`` and ``spark-submit``."""

from sidelined.cli import main

if __name__ == "__main__":
    main()
