"""Queries that read, validate and load raw CSV logs and manifests."""

from pyspark.sql import DataFrame, SparkSession
from fleetgauge.plans import pipeline
from fleetgauge.sources.store import scratch_store
from fleetgauge.sources.tables import read_table
