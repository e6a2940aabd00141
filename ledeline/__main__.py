"""CLI entry point for ``python -m ledeline`` or ``spark-submit ledeline/__main__.py``."""

from ledeline.cli import main

if __name__ == "__main__":
    main()
