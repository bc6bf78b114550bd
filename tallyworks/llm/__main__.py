"""Command-line interface for the corpus operators: ``python -m tallyworks.llm --help``."""

import argparse

from tallyworks.cli import discover_jobs, run_command
from tallyworks.llm import queries

if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        prog="tallyworks.llm", description="Training-corpus preparation for Spark."
    )
    run_command(parser, discover_jobs(queries), None)
