"""Command-line entry point: `python -m stowkeep.llm <query> <data folder> [options]`."""

from stowkeep import cli
from stowkeep.llm import queries

if __name__ == "__main__":
    cli.main(jobs=cli.collect_jobs(queries))
