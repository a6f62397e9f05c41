"""CLI entry point for the corpus jobs, run with ``python -m triptych.llm`` or ``spark-submit``."""

from triptych.cli import build_job_parser, run_job
from triptych.llm.jobs import COMMANDS

if __name__ == "__main__":
    run_job(build_job_parser("triptych.llm", COMMANDS)[0])
