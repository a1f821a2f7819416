"""Entry point for the command-line interface."""

from cohortloom.cli import main

if __name__ == "__main__":
    main()
