"""Scrape a warehouse's gauge metrics into the sample store that backs the dashboard."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from lakewarden.functions.times import Clock, utc_now
from lakewarden.session import materialize
from lakewarden.sources.samples import SampleStore
from lakewarden.sources.warehouse import Warehouse


def scrape_gauges(
    warehouse: Warehouse, store: SampleStore, instance: str, clock: Clock = utc_now
) -> DataFrame:
    """Store the ten gauges as samples of ``instance``, expire old ones, and return the new ones."""
    labels = {"ts": lit(clock()), "instance": lit(instance)}
    samples = materialize(warehouse.gauges().withColumns(labels))
    store.add(samples)
    store.expire()
    return samples
