"""Entry point for ``python -m shelfcast`` and for spark-submit."""

from shelfcast.cli import main

if __name__ == "__main__":
    main()
