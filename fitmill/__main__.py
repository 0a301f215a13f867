"""CLI entry point for ``python -m fitmill`` and ``spark-submit fitmill/__main__.py``."""

from fitmill.cli import main

if __name__ == "__main__":
    raise SystemExit(main())
