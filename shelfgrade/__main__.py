"""Entry point for ``python -m shelfgrade`` and ``spark-submit``."""

from shelfgrade.cli import main

if __name__ == "__main__":
    main()
