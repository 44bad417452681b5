"""CLI entry point: run ``python -m quotefolio`` or pass this file to ``spark-submit``."""

from quotefolio.cli import main

if __name__ == "__main__":
    main()
