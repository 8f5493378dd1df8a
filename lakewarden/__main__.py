"""Entry point for ``python -m lakewarden`` and ``spark-submit``."""

from lakewarden.cli import main

if __name__ == "__main__":
    main()
