"""Duplicate risk detection, the only enrichment rule that compares invoices with each other."""

from pyspark.sql import DataFrame

from duebook.functions.expressions import (
    derive,
    null_safe_flag,
    identifier,
    aliased_columns,
)
from duebook.operators.predecessor import with_predecessor
from duebook.operators.sieve import join_sparse
from duebook.schema import INVOICE_SCHEMA
from duebook.sizing import is_small
from duebook.sources.scratch import materialize

DUPLICATE_WINDOW_DAYS = 30

# Bucket posting dates by the window length, so a match is always in the same or an adjacent period.
POSTING_PERIOD = (
    f"floor(unix_date(nvl(posting_date, DATE '0001-01-01')) / {DUPLICATE_WINDOW_DAYS})"
)

_ORDER_COLUMNS = ("posting_date", "invoice_num")
_KEY_COLUMNS = ("vendor_num", *_ORDER_COLUMNS)
_KEY_HASH = f"xxhash64({', '.join(_KEY_COLUMNS)})"


def flag_duplicate_risk(invoices: DataFrame, narrow: bool = False) -> DataFrame:
    """Flag invoices that repeat the amount of their vendor's previous one within 30 days.

    Only neighbours are compared, so amounts A, B, A flag nothing, and the rule must see all of a
    vendor's invoices: filter afterwards. Currency and status play no role. Invoices of one day are
    ordered by number and then by their other columns, so the input's order does not matter.
    Needs parsed dates.

    With ``narrow``, a large input is scanned several times instead of being shuffled whole. That
    suits a stored table that is about to be shuffled into another order anyway.
    """
    tie_breakers = [
        name
        for name in INVOICE_SCHEMA
        if name in invoices.columns and name not in _KEY_COLUMNS
    ]
    flag_duplicates = (
        _flag_using_projection
        if narrow and not is_small(invoices)
        else _flag_using_full_rows
    )
    return flag_duplicates(invoices, tie_breakers)


def _flag_using_projection(invoices: DataFrame, tie_breakers: list[str]) -> DataFrame:
    """Flag duplicates like ``_flag_using_full_rows``, but shuffle only the comparison columns.

    ``_tag`` hashes the vendor, posting date and invoice number. A row with a unique hash needs no
    tie-breaking, so its flag is joined back on ``_tag``. Rows that share a hash, even through a
    collision, are shuffled in full.
    """
    columns = list(map(identifier, invoices.columns))
    hashed = derive(invoices, _tag=_KEY_HASH)
    tied_hashes = materialize(
        hashed.groupBy("_tag")
        .agg(*aliased_columns(_tied="count(*) > 1"))
        .where("_tied")
    )
    nulls_last = ", ".join(f"{name} IS NULL, {name}" for name in tie_breakers)
    comparison_columns = *_KEY_COLUMNS, "invoice_amount"
    full_row_columns = aliased_columns(
        _rank=f"struct({nulls_last})", _row=f"struct({', '.join(columns)})"
    )
    # Scan tied rows separately so that column pruning still applies to the rest.
    with_ties = join_sparse(hashed, tied_hashes, ["_tag"], "left_semi").select(
        *comparison_columns, *full_row_columns
    )
    without_ties = join_sparse(hashed, tied_hashes, ["_tag"], "left_anti").select(
        *comparison_columns
    )
    projected = without_ties.unionByName(with_ties, allowMissingColumns=True)
    flagged_or_tied = materialize(
        _flag_using_full_rows(projected, ["_rank"])
        .where("duplicate_risk_flag OR _row IS NOT NULL")
        .select("_row", *aliased_columns(_tag=_KEY_HASH, _flag="duplicate_risk_flag"))
    )
    flag_lookup = flagged_or_tied.where("_row IS NULL").select("_tag", "_flag")
    flag_lookup = materialize(
        flag_lookup.unionByName(tied_hashes, allowMissingColumns=True)
    )
    unique_rows = join_sparse(hashed, flag_lookup, ["_tag"], "left").where(
        "_tied IS NULL"
    )
    tied_rows = flagged_or_tied.where("_row IS NOT NULL").select("_row.*", "_flag")
    flagged = unique_rows.selectExpr(*columns, "_flag").union(tied_rows)
    return derive(flagged, duplicate_risk_flag=null_safe_flag("_flag")).drop("_flag")


def _flag_using_full_rows(invoices: DataFrame, tie_breakers: list[str]) -> DataFrame:
    with_previous = with_predecessor(
        invoices,
        key="vendor_num",
        order=_ORDER_COLUMNS,
        tie_breakers=tie_breakers,
        value="struct(invoice_amount, posting_date)",
    )
    is_duplicate_risk = null_safe_flag(
        "vendor_num IS NOT NULL AND invoice_amount = _before.invoice_amount"
        f" AND datediff(posting_date, _before.posting_date) <= {DUPLICATE_WINDOW_DAYS}"
    )
    return derive(with_previous, duplicate_risk_flag=is_duplicate_risk).drop("_before")
