"""Entry point for `python -m tillwatch` and for `spark-submit`."""

from tillwatch.cli import main

raise SystemExit(main())
