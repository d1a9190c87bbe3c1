"""CLI entry point for ``python -m profilelens`` and ``spark-submit``."""

from profilelens.cli import main

if __name__ == "__main__":
    main()
