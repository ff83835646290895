"""Run a text job from the command line: ``python -m pixelmill.llm JOB --input DIR --output DIR``."""

from pixelmill import cli
from pixelmill.llm import jobs

if __name__ == "__main__":
    cli.main(offered=cli.discover_jobs([jobs]))
