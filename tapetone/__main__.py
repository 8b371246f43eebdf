"""Entry point for ``python -m tapetone`` and ``spark-submit``."""

from tapetone.cli import main

if __name__ == "__main__":
    main()
