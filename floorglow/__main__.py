"""Run the command line with ``python -m floorglow`` or by submitting this file."""

from floorglow.cli import main

if __name__ == "__main__":
    main()
