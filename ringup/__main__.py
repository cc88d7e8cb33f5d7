"""CLI entry point for ``python -m ringup`` and spark-submit."""

from ringup.cli import main

if __name__ == "__main__":
    main()
