"""CLI entry point for `python -m starsift` and `spark-submit starsift/__main__.py`."""

from starsift.cli import main

if __name__ == "__main__":
    main()
