"""Entry point for ``python -m clickloom`` and ``spark-submit``."""

from clickloom.cli import main

if __name__ == "__main__":
    main()
