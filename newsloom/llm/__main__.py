"""CLI entry point for corpus jobs."""

from newsloom.cli import main
from newsloom.jobs import get_module_jobs
from newsloom.llm import queries

main(jobs=get_module_jobs(queries))
