"""Run a corpus job: ``python -m tillwatch.llm <command> ...``."""

from tillwatch import cli
from tillwatch.llm import plans

cli.main(jobs=cli.discover_plans(plans))
