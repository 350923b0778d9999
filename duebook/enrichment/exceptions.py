"""Exception classification: one issue label and urgency level per invoice that needs attention."""

from typing import NamedTuple

from pyspark.sql import DataFrame

from duebook.functions.expressions import derive, first_match, literal, nth


class Issue(NamedTuple):
    """An invoice exception type and the SQL condition that triggers it."""

    label: str
    urgency: str
    condition: str


# Issue labels and urgency levels in precedence order: an invoice gets the first match.
# Precedence is not urgency, so an overdue invoice that also missed its discount is Amber.
ISSUES = (
    Issue("Blocked Over 30 Days", "Red", "blocked_over_30_days"),
    Issue("In Review Over 15 Days", "Amber", "in_review_over_15_days"),
    Issue("Missed Discount", "Amber", "missed_discount_flag"),
    Issue("Duplicate Risk", "Yellow", "duplicate_risk_flag"),
    Issue("Late Payment", "Yellow", "late_payment_flag"),
    Issue("Overdue Invoice", "Red", "is_overdue"),
    Issue("Voided Invoice", "Yellow", "status = 'Voided'"),
    Issue("Partial Payment Outstanding", "Amber", "status = 'Partially Paid'"),
    Issue("Invoice In Review", "Amber", "status = 'In Review'"),
    Issue("Blocked Invoice", "Red", "status = 'Blocked'"),
)
_NO_ISSUE = Issue("", "", "true")

# Sort key for each urgency level, and the default for invoices without an issue.
URGENCY_SORT = {"Red": 1, "Amber": 2, "Yellow": 3}
DEFAULT_URGENCY_SORT = 9


def urgency_sort(urgency: str) -> str:
    """Return a sort key that orders urgency levels from most to least urgent."""
    cases = [
        (f"{urgency} = {literal(level)}", str(sort_key))
        for level, sort_key in URGENCY_SORT.items()
    ]
    return first_match(cases, otherwise=str(DEFAULT_URGENCY_SORT))


def classify_exceptions(invoices: DataFrame) -> DataFrame:
    """Add the issue type and urgency, or empty strings if none. Requires all other flags."""
    issues = (*ISSUES, _NO_ISSUE)
    first_match_index = first_match(
        (issue.condition, str(i)) for i, issue in enumerate(issues, start=1)
    )
    sort_keys = [
        URGENCY_SORT.get(issue.urgency, DEFAULT_URGENCY_SORT) for issue in issues
    ]
    return derive(
        derive(invoices, _issue=first_match_index),
        is_exception=f"_issue <= {len(ISSUES)}",
        issue_type=nth("_issue", [issue.label for issue in issues]),
        urgency_level=nth("_issue", [issue.urgency for issue in issues]),
        urgency_sort=nth("_issue", sort_keys),
    ).drop("_issue")
