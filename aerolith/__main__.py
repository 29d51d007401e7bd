"""Entry point for ``python -m aerolith``."""

from aerolith.cli import main

raise SystemExit(main())
