"""CLI entry point for `python -m treeledger` and `spark-submit`."""

from treeledger.cli import main

if __name__ == "__main__":
    main()
