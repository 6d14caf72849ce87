"""Run a training-data job from the command line: ``python -m shelfgrade.llm JOB INPUT_ROOT [options]``."""

from shelfgrade.cli import get_module_jobs, main
from shelfgrade.llm import jobs

if __name__ == "__main__":
    main(jobs=get_module_jobs(jobs))
