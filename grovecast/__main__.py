"""Entry point for ``python -m grovecast`` and ``spark-submit``."""

from grovecast.cli import main

if __name__ == "__main__":
    main()
