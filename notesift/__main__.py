"""Entry point for `python -m notesift` and `spark-submit`."""

from notesift.cli import main

if __name__ == "__main__":
    main()
