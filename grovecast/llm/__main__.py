"""CLI entry point for corpus reports: ``python -m grovecast.llm corpus <command> <data_dir>``."""

from grovecast import cli
from grovecast.llm import queries

if __name__ == "__main__":
    cli.main(subjects={"corpus": [queries]})
