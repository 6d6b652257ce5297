"""``python -m reelmart.llm`` lists and runs the corpus jobs."""

from reelmart.cli import main
from reelmart.llm import jobs
from reelmart.registry import discover_jobs

if __name__ == "__main__":
    main(jobs=discover_jobs(jobs))
