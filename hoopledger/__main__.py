"""Entry point for ``python -m hoopledger`` and for ``spark-submit``."""

from hoopledger.cli import main

if __name__ == "__main__":
    main()
