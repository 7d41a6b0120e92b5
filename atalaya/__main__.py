"""Entry point for ``python -m atalaya`` and ``spark-submit``."""

from atalaya.cli import main

if __name__ == "__main__":
    main()
