"""Entry point for ``python -m casemart`` and for ``spark-submit``."""

from casemart.cli import main

if __name__ == "__main__":
    main()
