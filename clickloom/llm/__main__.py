"""CLI for the corpus jobs: ``python -m clickloom.llm JOB SOURCE [OUTPUT] [--option VALUE ...]``."""

from clickloom.cli import main
from clickloom.llm import jobs

if __name__ == "__main__":
    main(modules=[jobs])
