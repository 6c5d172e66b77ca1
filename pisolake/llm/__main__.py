"""`python -m pisolake.llm <job> <lake>` runs one of the corpus jobs."""

from pisolake import cli
from pisolake.llm.jobs import JOBS

if __name__ == "__main__":
    cli.main(available={job.__name__: job for job in JOBS})
