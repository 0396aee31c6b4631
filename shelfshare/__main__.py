"""Entry point for ``python -m shelfshare`` and ``spark-submit``."""

from shelfshare.cli import main

if __name__ == "__main__":
    main()
