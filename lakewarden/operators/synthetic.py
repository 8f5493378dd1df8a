"""Deterministic synthetic orders for testing the jobs before a real feed is available."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    conv,
    date_format,
    date_sub,
    explode,
    greatest,
    least,
    length,
    lit,
    lpad,
    md5,
    sequence,
    substring,
)

from lakewarden.functions.times import utc_date
from lakewarden.session import get_shuffle_partitions

ORDERS_PER_CHUNK = 10_000


@dataclass(frozen=True)
class SalesProfile:
    """Size and value ranges of a synthetic batch. All ranges are inclusive."""

    orders: int = 500
    days_back: tuple[int, int] = (0, 6)
    cents: tuple[int, int] = (1_000, 50_000)
    customers: tuple[int, int] = (1, 90)
    quantity: tuple[int, int] = (1, 8)
    country: str = "BR"

    def __post_init__(self) -> None:
        if self.orders < 1:
            raise ValueError("a sample batch needs at least one order")


DEFAULT_PROFILE = SalesProfile()


def generate_sample_orders(
    requests: DataFrame, profile: SalesProfile = DEFAULT_PROFILE
) -> DataFrame:
    """Generate a batch of valid raw orders per request, seeded by its UTC request date.

    Each value is derived from a hash of the date, sequence number and column name. Unlike ``rand``,
    this is deterministic regardless of partitioning or retries. Batches are generated in chunks
    distributed across the cluster, so a single batch can be arbitrarily large.
    """
    day, seq = col("day"), col("seq")

    def hash_to_range(column: str, bounds: tuple[int, int]) -> Column:
        low, high = bounds
        digest = md5(
            concat_ws("/", day.cast("string"), seq.cast("string"), lit(column))
        )
        return (
            conv(substring(digest, 1, 12), 16, 10).cast("long") % (high - low + 1) + low
        )

    chunk_starts = sequence(
        lit(1).cast("long"), lit(profile.orders), lit(ORDERS_PER_CHUNK)
    )
    chunk_end = least(col("first") + (ORDERS_PER_CHUNK - 1), lit(profile.orders))
    order_id = concat_ws(
        "-", lit("order"), date_format(day, "yyyyMMdd"), _zero_pad(seq, 4)
    )
    customer_id = concat(
        lit("customer-"), _zero_pad(hash_to_range("customer_id", profile.customers), 3)
    )
    return (
        requests.withColumn("day", utc_date("requested_at"))
        .select("run_id", "day", explode(chunk_starts).alias("first"))
        .repartition(get_shuffle_partitions(requests.sparkSession), "run_id", "first")
        .select("run_id", "day", explode(sequence("first", chunk_end)).alias("seq"))
        .select(
            "seq",
            "run_id",
            order_id.alias("order_id"),
            customer_id.alias("customer_id"),
            date_sub(
                day, hash_to_range("sale_date", profile.days_back).cast("int")
            ).alias("sale_date"),
            (hash_to_range("amount", profile.cents) / 100).alias("amount"),
            hash_to_range("quantity", profile.quantity).cast("int").alias("quantity"),
            lit(profile.country).alias("country"),
        )
    )


def _zero_pad(number: Column, width: int) -> Column:
    """Zero-pad to at least ``width`` digits; ``lpad`` alone would truncate longer numbers."""
    digits = number.cast("string")
    return lpad(digits, greatest(length(digits), lit(width)), "0")
