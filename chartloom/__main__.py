"""Entry point for ``python -m chartloom <job> --source <tables>``."""

from chartloom.cli import main

if __name__ == "__main__":
    main()
