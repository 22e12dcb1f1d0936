"""CLI entry point for the corpus jobs: ``python -m deedmill.llm``."""

from deedmill.cli import main
from deedmill.llm.jobs import JOBS

if __name__ == "__main__":
    main(jobs={job.__name__: job for job in JOBS})
