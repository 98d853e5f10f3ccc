"""Run a corpus job from the command line: ``python -m rillgauge.llm JOB --data FOLDER``."""

from rillgauge.cli import main
from rillgauge.llm import jobs

if __name__ == "__main__":
    main(jobs={name: getattr(jobs, name) for name in jobs.__all__})
