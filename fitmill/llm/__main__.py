"""Entry point for running the corpus CLI with ``python -m fitmill.llm``."""

from fitmill.llm.cli import main

if __name__ == "__main__":
    raise SystemExit(main())
