"""Alert on new invoices that have the same vendor and amount as a recent invoice."""

from pyspark.sql import DataFrame, SparkSession

from duebook.changes.feed import IS_INSERT
from duebook.enrichment.duplicate_risk import DUPLICATE_WINDOW_DAYS, POSTING_PERIOD
from duebook.enrichment.rules import parse_dates
from duebook.functions.expressions import array_literal, derive, aliased_columns
from duebook.operators.grouping import SkewAwareGrouping
from duebook.operators.ordered import OrderedGroups
from duebook.schema import INVOICE_CHANGE_SCHEMA, TYPED_INVOICE_SCHEMA, select_fields
from duebook.settings import DEFAULT_SETTINGS, Settings
from duebook.sources.batch_tables import BatchLog, Clustering, UpsertTable
from duebook.sources.scratch import reusable
from duebook.streaming.job import MicroBatchJob, append_deduplicated

_MATCH_KEYS = ("vendor_num", "invoice_amount")
_BILL_SCHEMA = select_fields(
    TYPED_INVOICE_SCHEMA, "invoice_num", *_MATCH_KEYS, "posting_date"
)
_INSERT_SCHEMA = _BILL_SCHEMA | select_fields(
    INVOICE_CHANGE_SCHEMA, "sent_at", "update_id"
)
_ALERT_SCHEMA = select_fields(
    _INSERT_SCHEMA, "update_id", "invoice_num", *_MATCH_KEYS
) | {
    "match_count": "bigint",
    "first_match": "string",
}

# Nulls sort first within a struct, which puts exported invoices before every insert.
_ARRIVAL_ORDER = "struct(sent_at, update_id)"

_PERIOD_CLUSTERING = Clustering("update_id", POSTING_PERIOD)
# A new insert affects alerts in adjacent periods, and recomputing those needs their adjacent periods too.
_PERIOD_OFFSETS = range(-2, 3)


class DuplicateAlertStream(MicroBatchJob):
    """Checks each insert in the change feed for duplicates in the export and in inserts sent earlier.

    A match has a different invoice number, the same vendor and amount, and a posting date within
    30 days. Each insert has at most one alert, which is updated if an earlier match arrives late.
    """

    def __init__(
        self, spark: SparkSession, folder: str, settings: Settings = DEFAULT_SETTINGS
    ):
        super().__init__(spark, folder, settings)
        self._exported = BatchLog(
            spark, f"{folder}/exported", _INSERT_SCHEMA, _PERIOD_CLUSTERING
        )
        self._inserts = BatchLog(
            spark, f"{folder}/inserts", _INSERT_SCHEMA, _PERIOD_CLUSTERING
        )
        self._alerts = UpsertTable(
            spark, f"{folder}/alerts", _ALERT_SCHEMA, "update_id", ["match_count"]
        )

    def load(self, export: DataFrame) -> None:
        """Load the initial export, unless one is already loaded. Call this before starting the stream."""
        self._pin_settings()
        invoices = parse_dates(export, self._settings).select(*_BILL_SCHEMA).dropna()
        self._exported.append("all", invoices, clustered=True)

    def process(self, batch: DataFrame, name: str) -> None:
        batch_inserts = parse_dates(
            batch.where(IS_INSERT).select(*_INSERT_SCHEMA), self._settings
        ).dropna()
        new_inserts = append_deduplicated(
            self._inserts, name, batch_inserts, "update_id"
        )
        lookup_keys = (
            derive(new_inserts, step=f"explode({array_literal(_PERIOD_OFFSETS)})")
            .groupBy(*_MATCH_KEYS, *aliased_columns(period=f"{POSTING_PERIOD} + step"))
            .agg(
                *aliased_columns(
                    first_new=f"min(IF(abs(step) <= 1, {_ARRIVAL_ORDER}, NULL))"
                )
            )
        )
        periods = {
            period + offset
            for period in _PERIOD_CLUSTERING.partitions_of(new_inserts)
            for offset in _PERIOD_OFFSETS
        }
        exported = self._exported.read(partitions=periods)
        inserted = self._inserts.read(partitions=periods)
        known_invoices = derive(exported.union(inserted), period=POSTING_PERIOD)
        related_invoices = reusable(_join_by_period(known_invoices, lookup_keys))
        affected_inserts = related_invoices.where(f"{_ARRIVAL_ORDER} >= first_new")
        self._alerts.merge(name, _alerts(affected_inserts, related_invoices))

    def read(self) -> DataFrame:
        """Return each flagged insert with the count and minimum of its matching invoice numbers."""
        return self._alerts.read()


def _join_by_period(invoices: DataFrame, lookup_keys: DataFrame) -> DataFrame:
    """Sort-merge join on vendor, amount and period, so neither side is collected to the driver.

    Spark estimates the size of ``lookup_keys`` from compressed files, before rows are exploded into
    nearby periods. Without the hint, every micro-batch would broadcast many times the threshold.
    """
    return SkewAwareGrouping.measure(invoices, *_MATCH_KEYS, "period").join(
        invoices, lookup_keys.hint("merge")
    )


def _alerts(inserts: DataFrame, known_invoices: DataFrame) -> DataFrame:
    """Count each insert's matches without a pairwise join.

    Inserts with the same vendor, amount and posting date share their candidates. Candidates are
    deduplicated to the first arrival of each invoice number, then sorted together with the inserts.
    A running count and the two lowest invoice numbers so far give the result for every insert. Two
    are tracked because one may be the insert's own number.
    """
    period_columns = aliased_columns(
        day="posting_date", period="explode(sequence(period - 1, period + 1))"
    )
    lookup_keys = inserts.select(*_MATCH_KEYS, *period_columns).distinct()
    candidates = (
        _join_by_period(known_invoices, lookup_keys)
        .where(f"abs(datediff(posting_date, day)) <= {DUPLICATE_WINDOW_DAYS}")
        .groupBy(*_MATCH_KEYS, "day", *aliased_columns(number="invoice_num"))
        .agg(*aliased_columns(arrival=f"min({_ARRIVAL_ORDER})"))
    )
    insert_events = inserts.select(
        *_MATCH_KEYS,
        "update_id",
        "invoice_num",
        *aliased_columns(day="posting_date", arrival=_ARRIVAL_ORDER),
    )
    events = reusable(candidates.unionByName(insert_events, allowMissingColumns=True))
    second_min_candidate = "IF(number < least_before, least_before, IF(number > least_before, number, NULL))"
    match_stats = (
        OrderedGroups.of(
            events,
            SkewAwareGrouping.measure(events, *_MATCH_KEYS, "day"),
            "arrival",
            "number",
        )
        .with_running_sums(numbers="int(number IS NOT NULL)")
        .with_running_minimums(least_number="number")
        .with_previous(least_before="least_number")
        .with_running_minimums(second_least=second_min_candidate)
        .derive(
            match_count="numbers - 1",
            first_match="IF(least_number = invoice_num, second_least, least_number)",
        )
    )
    return match_stats.rows.where("update_id IS NOT NULL AND match_count > 0").select(
        *_ALERT_SCHEMA
    )
