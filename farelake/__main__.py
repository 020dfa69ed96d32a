"""Entry point for ``python -m farelake`` and spark-submit."""

from farelake.cli import main

if __name__ == "__main__":
    main()
