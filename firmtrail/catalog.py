"""Registry of all queries and streams by name, used by the CLI."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from firmtrail.analysis import queries as analysis
from firmtrail.jobs import queries as jobs
from firmtrail.plans import queries as plans
from firmtrail.quality import queries as quality
from firmtrail.serving import queries as serving
from firmtrail.sources import queries as sources
from firmtrail.streaming.checks import CheckActivityStream
from firmtrail.streaming.elements import ElementValuesStream
from firmtrail.streaming.ingest import DownloadStream
from firmtrail.streaming.register import CompanyHistoryStream
from firmtrail.streaming.tax import LatestQuartersStream, RevisionsStream

# The public functions of each package's `queries` module.
QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for module in (jobs, sources, plans, quality, serving, analysis)
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}

STREAMS = {
    stream.name: stream
    for stream in (
        DownloadStream,
        LatestQuartersStream,
        RevisionsStream,
        CompanyHistoryStream,
        ElementValuesStream,
        CheckActivityStream,
    )
}
