"""Entry point for `python -m skymart` and for `spark-submit`."""

from skymart.cli import main

if __name__ == "__main__":
    main()
