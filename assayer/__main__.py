"""Entry point for ``python -m assayer``."""

from assayer.cli import main

if __name__ == "__main__":
    raise SystemExit(main())
