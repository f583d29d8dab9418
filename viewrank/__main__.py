"""Entry point for `python -m viewrank` and `spark-submit viewrank/__main__.py`."""

from viewrank.cli import main

if __name__ == "__main__":
    main()
