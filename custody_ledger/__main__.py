"""CLI entry point for ``python -m custody_ledger`` and ``spark-submit``."""

from custody_ledger.cli import main

if __name__ == "__main__":
    main()
