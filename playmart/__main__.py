"""CLI entry point for `python -m playmart` and `spark-submit playmart/__main__.py`."""

from playmart.cli import main

if __name__ == "__main__":
    main()
