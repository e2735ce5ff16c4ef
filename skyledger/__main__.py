"""Entry point for running the CLI with `python -m skyledger` or `spark-submit`."""

from skyledger.cli import main

if __name__ == "__main__":
    main()
