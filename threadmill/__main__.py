"""Entry point for ``python -m threadmill`` and for ``spark-submit``."""

from threadmill.cli import main

if __name__ == "__main__":
    main()
