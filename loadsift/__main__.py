"""Entry point for `python -m loadsift`."""

from loadsift.cli import main

raise SystemExit(main())
