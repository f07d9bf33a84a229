"""Entry point for `python -m runsheet` and spark-submit."""

from runsheet.cli import main

if __name__ == "__main__":
    main()
