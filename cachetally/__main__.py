"""CLI entry point for `python -m cachetally` and spark-submit."""

from cachetally.cli import main

if __name__ == "__main__":
    main()
