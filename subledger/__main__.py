"""Entry point for ``python -m subledger`` and ``spark-submit``."""

from subledger.cli import main

if __name__ == "__main__":
    main()
