"""Entry point for ``python -m footfall`` and for ``spark-submit``."""

from footfall.cli import main

raise SystemExit(main())
