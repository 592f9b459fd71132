"""Entry point for ``python -m sitesift`` and ``spark-submit``."""

from sitesift.cli import main

if __name__ == "__main__":
    main()
