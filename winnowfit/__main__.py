"""CLI entry point for ``python -m winnowfit`` and ``spark-submit``."""

from winnowfit.cli import main

raise SystemExit(main())
