"""Find contiguous runs of an account's bills, of any length, that sum to a payment amount.

Bills and payments are grouped into blocks. A tile combines a block of payments with a start block
and an end block of bills. This distributes a large account across tasks and checks every
(payment, starting bill) pair without materializing a row for each one.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from duebook.functions.expressions import derive, aliased_columns
from duebook.operators.grouping import SkewAwareGrouping, join_lookup, join_many_to_many
from duebook.operators.ordered import OrderedGroups
from duebook.schema import MONEY_TOTAL_TYPE
from duebook.sizing import shuffle_partitions, task_rows
from duebook.sources.scratch import reusable
from duebook.treasury.bank import ACCOUNT_KEYS

# Bounds memory usage per tile; does not affect results.
_BLOCK_ROWS = 2048


def find_unique_runs(payments: DataFrame, bill_queue: DataFrame) -> DataFrame:
    """Return payments matching exactly one run posted by their ``day``, with the run's ``start``."""

    def search_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for tile in zip(*batch.columns, strict=True):
                if matches := _search_tile(*(column.values for column in tile)):
                    yield matches

    tiles = _build_tiles(payments, bill_queue)
    payment_type = tiles.schema["payments"].dataType.elementType.simpleString()
    return (
        tiles.mapInArrow(
            search_batches,
            f"payment {payment_type}, start {MONEY_TOTAL_TYPE}, runs long",
        )
        .select("payment.*", "start", "runs")
        .groupBy(*payments.columns)
        .agg(*aliased_columns(start="min(start)", runs="sum(runs)"))
        .where("runs = 1")
        .drop("runs")
    )


def _build_tiles(payments: DataFrame, bill_queue: DataFrame) -> DataFrame:
    """Build tiles of ``payments``, ``starts`` and ``ends``, pruned by amount range.

    ``posted`` holds the bills' posting dates from the first start to the last end. Any
    intermediate blocks are collapsed into a single entry, their latest posting date.
    """
    block_size = min(_BLOCK_ROWS, task_rows(bill_queue.sparkSession))
    bill_blocks = reusable(
        join_lookup(
            bill_queue,
            payments.select(*ACCOUNT_KEYS).distinct(),
            ACCOUNT_KEYS,
            "left_semi",
        )
        .transform(derive, block=f"turn DIV {block_size}")
        .groupBy(*ACCOUNT_KEYS, "block")
        .agg(
            *aliased_columns(
                bills="sort_array(collect_list(struct(bill_start, bill_end, posted)))"
            ),
            *aliased_columns(
                low="min(bill_start)", high="max(bill_end)", latest="max(posted)"
            ),
        )
    )
    sort_keys = "amount", "payment_id", "day"
    payment_blocks = reusable(
        OrderedGroups.of(
            payments, SkewAwareGrouping.measure(payments, *ACCOUNT_KEYS), *sort_keys
        )
        .with_running_sums(place="1")
        .derive(lot=f"place DIV {block_size}")
        .rows.groupBy(*ACCOUNT_KEYS, "lot")
        .agg(
            *aliased_columns(
                payments=f"collect_list(struct({', '.join(payments.columns)}))"
            ),
            *aliased_columns(smallest="min(amount)", largest="max(amount)"),
        )
    )
    start_blocks = bill_blocks.select(
        *ACCOUNT_KEYS, *aliased_columns(head="block", head_low="low", head_high="high")
    )
    end_blocks = bill_blocks.select(
        *ACCOUNT_KEYS, "low", "high", "latest", *aliased_columns(tail="block")
    )
    preceding_window = (
        f"OVER (PARTITION BY {', '.join(ACCOUNT_KEYS)}, head ORDER BY tail "
        "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    )
    block_pairs = reusable(
        join_many_to_many(start_blocks, end_blocks, ACCOUNT_KEYS)
        .where("head <= tail")
        .transform(
            derive,
            posted_between=f"max(IF(tail > head, latest, NULL)) {preceding_window}",
        )
    )
    tiles = reusable(
        join_many_to_many(block_pairs, payment_blocks.drop("payments"), ACCOUNT_KEYS)
        .where("largest > low - head_high AND smallest <= high - head_low")
        .select(*ACCOUNT_KEYS, "lot", "head", "tail", "posted_between")
    )
    tiles = join_lookup(
        tiles,
        payment_blocks.select(*ACCOUNT_KEYS, "lot", "payments"),
        [*ACCOUNT_KEYS, "lot"],
    )
    for side in "head", "tail":
        bills = bill_blocks.selectExpr(
            *ACCOUNT_KEYS, f"block AS {side}", f"bills AS {side}_bills"
        )
        tiles = tiles.join(bills, [*ACCOUNT_KEYS, side])
    cross_block_dates = "concat(head_bills.posted, array_compact(array(posted_between)), tail_bills.posted)"
    num_partitions = shuffle_partitions(bill_queue.sparkSession)
    return tiles.repartition(
        num_partitions, *ACCOUNT_KEYS, "lot", "head", "tail"
    ).select(
        "payments",
        *aliased_columns(starts="head_bills.bill_start", ends="tail_bills.bill_end"),
        *aliased_columns(
            posted=f"IF(head = tail, head_bills.posted, {cross_block_dates})"
        ),
    )


def _search_tile(
    payments: pa.Array, starts: pa.Array, ends: pa.Array, posted: pa.Array
) -> pa.RecordBatch:
    """Return each ``payment`` matched in a tile, with its count of ``runs`` and first ``start``."""
    amounts, start_cents, end_cents = map(
        _to_cents, (payments.field("amount"), starts, ends)
    )
    payment_dates = np.array(payments.field("day"))
    posting_dates = np.array(posted)
    run_counts, first_start_indices = np.zeros((2, len(payments)), np.int64)
    for i in range(len(payments)):
        target_ends = start_cents + amounts[i : i + 1]
        end_indices = np.searchsorted(end_cents[:-1], target_ends)
        if len(start_indices := np.flatnonzero(end_cents[end_indices] == target_ends)):
            unposted_counts = np.append(0, np.cumsum(posting_dates > payment_dates[i]))
            start_indices = start_indices[
                unposted_counts[start_indices]
                == unposted_counts[-len(ends) :][end_indices[start_indices]]
            ]
            run_counts[i], first_start_indices[i] = len(start_indices), next(
                iter(start_indices), 0
            )
    result = pa.record_batch(
        {
            "payment": payments,
            "start": starts.take(first_start_indices),
            "runs": run_counts,
        }
    )
    return result.filter(run_counts > 0)


def _to_cents(amounts: pa.Array) -> np.ndarray:
    """Convert amounts to exact cents, as int64 or as Python ints if adding two could overflow."""
    cents = [int(amount.scaleb(2)) for amount in amounts.to_pylist()]
    return np.array(cents, np.int64 if max(cents) < 2**62 else object)
