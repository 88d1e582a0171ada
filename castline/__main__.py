"""CLI entry point for ``python -m castline``."""

from castline.cli import main

if __name__ == "__main__":
    main()
