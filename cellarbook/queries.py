"""Registry of built-in queries by name. Each takes a SparkSession and an input data directory."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from cellarbook.plans.catalogue import queries as catalogue
from cellarbook.plans.models import queries as models
from cellarbook.plans.quality import queries as quality
from cellarbook.plans.report import queries as report
from cellarbook.plans.sales import queries as sales
from cellarbook.streaming import queries as streaming

Query = Callable[[SparkSession, str], DataFrame]

QUERIES: dict[str, Query] = {
    name: query
    for module in (report, catalogue, sales, quality, models, streaming)
    for name, query in inspect.getmembers(module, inspect.isfunction)
    if query.__module__ == module.__name__ and not name.startswith("_")
}
