"""``python -m trackmill.llm``, and the file to hand to ``spark-submit``."""

from trackmill.llm.cli import main

if __name__ == "__main__":
    main()
