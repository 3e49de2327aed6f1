"""Registry of built-in queries. Each takes a SparkSession and a directory of input tables."""

from collections.abc import Callable
from inspect import getmembers, isfunction

from pyspark.sql import DataFrame, SparkSession

from carrylens.alerts import queries as alerts
from carrylens.health import queries as health
from carrylens.ingest import queries as ingest
from carrylens.lake import queries as lake
from carrylens.plans import queries as plans
from carrylens.radar import queries as radar
from carrylens.research import queries as research
from carrylens.streaming import queries as streaming

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: query
    for module in (radar, ingest, plans, alerts, lake, health, research, streaming)
    for name, query in getmembers(module, isfunction)
    if query.__module__ == module.__name__ and not name.startswith("_")
}
