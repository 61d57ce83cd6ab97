"""Entry point for ``python -m textsieve`` and ``spark-submit``."""

from textsieve.cli import main

if __name__ == "__main__":
    main()
