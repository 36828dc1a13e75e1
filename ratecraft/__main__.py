"""CLI entry point: ``python -m ratecraft --help``."""

from ratecraft.cli import main

if __name__ == "__main__":
    main()
