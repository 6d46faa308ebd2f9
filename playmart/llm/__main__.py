"""Entry point for `python -m playmart.llm`."""

from playmart.llm.cli import main

if __name__ == "__main__":
    main()
