"""``python -m chartloom.llm <job>`` runs one of the corpus jobs."""

from chartloom.cli import main
from chartloom.llm import queries

if __name__ == "__main__":
    main(module=queries)
