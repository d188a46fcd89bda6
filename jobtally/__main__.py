"""Entry point for ``python -m jobtally`` and ``spark-submit``."""

from jobtally.cli import main

if __name__ == "__main__":
    main()
