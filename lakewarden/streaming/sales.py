"""Run the sales workflow on a stream of run requests."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from lakewarden.jobs.sales import RunsFailed, SalesJob
from lakewarden.jobs.workflow import run_and_heal
from lakewarden.operators.schedule import includes_last_request, last_request
from lakewarden.schemas import RUN_REQUESTS
from lakewarden.sources.inputs import TableReader
from lakewarden.sources.parquet import ParquetTable
from lakewarden.streaming.batches import StreamConfig, start_foreach_batch

_log = logging.getLogger(__name__)


def process_request_stream(
    requests: DataFrame,
    read_orders: TableReader,
    job: SalesJob,
    stream_config: StreamConfig,
    rules: DataFrame | None = None,
    stop_on_error: bool = True,
) -> StreamingQuery:
    """Run the sales job and healing for each micro-batch, using the orders delivered so far.

    The latest request is persisted alongside the checkpoint, so a late-arriving request is
    processed without overwriting newer totals in the mart. If the sales job raises, its runs are
    recorded as failed and healed. The batch is then complete: it is never rerun, and its runs are
    left to ``SalesJob.resume``. With ``stop_on_error``, a storage or source error then stops the
    stream until it is restarted. Runs that fail because of their own data never stop the stream.
    """
    spark = requests.sparkSession
    last_request_table = ParquetTable(
        spark, f"{stream_config.checkpoint}/last_request", RUN_REQUESTS
    )

    def process_batch(batch_df: DataFrame, batch_label: str) -> None:
        last_request_table.replace(
            last_request(batch_df.unionByName(last_request_table.read())), batch_label
        )
        should_publish = includes_last_request(batch_df, last_request_table.read())
        try:
            run_and_heal(job, batch_df, read_orders, rules, should_publish, batch_label)
        except Exception as error:
            if stop_on_error and not isinstance(error, RunsFailed):
                raise
            _log.exception(
                "The batch %s failed; going on with the next one", batch_label
            )

    return start_foreach_batch(
        requests.select(*RUN_REQUESTS.columns), stream_config, process_batch
    )
