"""Run the streaming jobs over all available files in a directory, writing to a scratch store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cellarbook.plans.catalogue.changes import WINE
from cellarbook.plans.catalogue.inserts import read_catalogue_with_origin
from cellarbook.plans.catalogue.writes import BATCH_LOG
from cellarbook.plans.report.stored import REPORT
from cellarbook.sources.shop import Shop
from cellarbook.sources.streams import read_stream
from cellarbook.streaming import catalogue, matching, requests, sales
