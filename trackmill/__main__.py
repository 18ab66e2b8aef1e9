"""Entry point for ``python -m trackmill`` and ``spark-submit``."""

from trackmill.cli import main

if __name__ == "__main__":
    main()
