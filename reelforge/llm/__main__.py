"""Entry point for ``python -m reelforge.llm JOB DATA_DIR [options]``."""

from reelforge.cli import main
from reelforge.llm.jobs import TOPICS

if __name__ == "__main__":
    main(topics=TOPICS)
