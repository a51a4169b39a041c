"""CLI entry point for `python -m wordtide` and `spark-submit`."""

from wordtide.cli import main

if __name__ == "__main__":
    main()
