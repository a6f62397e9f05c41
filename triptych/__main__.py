"""Entry point for ``python -m triptych`` and for ``spark-submit``."""

from triptych.cli import main

if __name__ == "__main__":
    main()
