"""Run the CLI with ``python -m formleaf``."""

from formleaf.cli import main

if __name__ == "__main__":
    main()
