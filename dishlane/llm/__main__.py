"""Entry point for ``python -m dishlane.llm`` and ``spark-submit``."""

from dishlane.llm.cli import main

if __name__ == "__main__":
    main()
