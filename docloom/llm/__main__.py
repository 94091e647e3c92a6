"""``python -m docloom.llm JOB ...`` runs one of the corpus jobs."""

import sys

from docloom import cli
from docloom.llm import jobs

if __name__ == "__main__":
    sys.exit(cli.main(offered=cli.discover_jobs(jobs)))
