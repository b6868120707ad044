"""Entry point for ``python -m bomcast`` and ``spark-submit``."""

from bomcast.cli import main

if __name__ == "__main__":
    main()
