"""Entry point for `python -m duebook.llm` and for `spark-submit`."""

from duebook.llm.cli import main

if __name__ == "__main__":
    main()
