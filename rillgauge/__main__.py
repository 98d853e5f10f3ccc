"""Entry point for ``python -m rillgauge`` and ``spark-submit``."""

from rillgauge.cli import main

if __name__ == "__main__":
    main()
