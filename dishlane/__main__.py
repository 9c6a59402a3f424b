"""Entry point for ``python -m dishlane`` and ``spark-submit``."""

from dishlane.cli import main

if __name__ == "__main__":
    main()
