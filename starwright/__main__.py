"""CLI entry point: run ``python -m starwright``, or pass this file to ``spark-submit``."""

from starwright.cli import main

if __name__ == "__main__":
    raise SystemExit(main())
