"""Entry point for ``python -m deedmill`` and ``spark-submit``."""

from deedmill.cli import main

if __name__ == "__main__":
    main()
