"""CLI entry point for ``python -m helpsift.llm`` and ``spark-submit``."""

from helpsift.llm.cli import main

if __name__ == "__main__":
    main()
