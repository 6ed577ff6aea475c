"""CLI entry point. Run ``python -m modelyard`` or pass this file to ``spark-submit``."""

from modelyard.cli import main

if __name__ == "__main__":
    main()
