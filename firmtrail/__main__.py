"""Entry point for `python -m firmtrail` and `spark-submit`."""

from firmtrail.cli import main

raise SystemExit(main())
