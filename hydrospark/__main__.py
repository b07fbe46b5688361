"""Entry point for ``python -m hydrospark`` and ``spark-submit``."""

from hydrospark.cli import main

if __name__ == "__main__":
    main()
