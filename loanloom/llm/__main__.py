"""Entry point for running the corpus jobs with ``python -m loanloom.llm``."""

from loanloom import cli
from loanloom.llm import plans

if __name__ == "__main__":
    cli.main(offered=cli.discover_jobs(plans))
