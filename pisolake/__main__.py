"""Entry point for `python -m pisolake` and for spark-submit."""

from pisolake.cli import main

if __name__ == "__main__":
    main()
