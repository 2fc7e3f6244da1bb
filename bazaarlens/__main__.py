"""Entry point for ``python -m bazaarlens`` and ``spark-submit``."""

from bazaarlens.cli import main

if __name__ == "__main__":
    main()
