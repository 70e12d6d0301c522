"""CLI entry point. Run `python -m stocktake`, or pass this file to spark-submit."""

from stocktake.cli import main

if __name__ == "__main__":
    main()
