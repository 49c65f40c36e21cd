"""Command-line interface: ``python -m segmentry.llm <job> --source ... --target ...``."""

from segmentry.cli import main
from segmentry.llm.queries import JOBS

if __name__ == "__main__":
    main(jobs=JOBS)
