"""CLI entry point for ``python -m flightcase`` and ``spark-submit``."""

from flightcase.cli import main

if __name__ == "__main__":
    main()
