"""``python -m bazaarlens.llm JOB FOLDER``: run a corpus job."""

from bazaarlens import cli
from bazaarlens.llm import jobs

if __name__ == "__main__":
    cli.main(offered=cli.discover_jobs([jobs]))
