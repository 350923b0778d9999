"""Incrementally aggregate daily cash outflow from the stream of cleared bank payments."""

from pyspark.sql import DataFrame, SparkSession

from duebook.functions.expressions import derive, aliased_columns
from duebook.functions.money import cast_to_total, total
from duebook.schema import MONEY_TOTAL_TYPE, PAYMENT_SCHEMA, select_fields
from duebook.settings import DEFAULT_SETTINGS, Settings
from duebook.sources.batch_tables import BatchLog, Clustering
from duebook.streaming.job import MicroBatchJob, append_deduplicated, overwrite_once

_KEY_SCHEMA = {"cleared_on": "date"} | select_fields(
    PAYMENT_SCHEMA, "currency", "payment_method"
)
_COUNTED_PAYMENT_SCHEMA = (
    select_fields(PAYMENT_SCHEMA, "payment_id", "amount") | _KEY_SCHEMA
)
_METRICS_SCHEMA = {
    "payment_count": "bigint",
    "paid_out": MONEY_TOTAL_TYPE,
    "refunded": MONEY_TOTAL_TYPE,
}


class BankOutflowStream(MicroBatchJob):
    """Aggregates payments and refunds by clearing date, currency and method, counting each once.

    Late-arriving payments are always included. Duplicates are identified by payment ID only.
    """

    INBOX_LAYOUT = PAYMENT_SCHEMA

    def __init__(
        self, spark: SparkSession, folder: str, settings: Settings = DEFAULT_SETTINGS
    ):
        super().__init__(spark, folder, settings)
        self._counted = BatchLog(
            spark,
            f"{folder}/counted",
            _COUNTED_PAYMENT_SCHEMA,
            Clustering("payment_id"),
        )
        self._figures = BatchLog(
            spark, f"{folder}/outflow", _KEY_SCHEMA | _METRICS_SCHEMA
        )

    def process(self, batch: DataFrame, name: str) -> None:
        payments = derive(batch, cleared_on="date(paid_at)").select(
            *_COUNTED_PAYMENT_SCHEMA
        )
        row_metrics = aliased_columns(
            payment_count="1",
            paid_out="greatest(amount, 0)",
            refunded="-least(amount, 0)",
        )
        deltas = append_deduplicated(
            self._counted, name, payments, "payment_id"
        ).select(*_KEY_SCHEMA, *row_metrics)
        aggregations = aliased_columns(
            payment_count="sum(payment_count)",
            paid_out=total("paid_out"),
            refunded=total("refunded"),
        )
        daily_totals = (
            self._figures.read()
            .unionByName(deltas)
            .groupBy(*_KEY_SCHEMA)
            .agg(*aggregations)
        )
        overwrite_once(self._figures, name, daily_totals)

    def read(self) -> DataFrame:
        """Return the daily totals and net outflow, including the most recent days."""
        return derive(
            self._figures.read(), net_outflow=cast_to_total("paid_out - refunded")
        )
