"""Entry point for ``python -m skypass`` and ``spark-submit``."""

from skypass.cli import main

if __name__ == "__main__":
    main()
