"""Date and time expressions that are independent of the session time zone and locale."""

from duebook.functions.expressions import literal, nth
from duebook.settings import ISO_DATE_FORMAT

MONTH_NAMES = (
    "Jan",
    "Feb",
    "Mar",
    "Apr",
    "May",
    "Jun",
    "Jul",
    "Aug",
    "Sep",
    "Oct",
    "Nov",
    "Dec",
)

_ISO_DATE_PATTERN = r"^(?!0000)\d{4}-\d\d-\d\d\z"


def parse_date(text: str, date_format: str = ISO_DATE_FORMAT) -> str:
    """Parse a date in exactly the given format. Invalid values return null instead of raising."""
    if date_format != ISO_DATE_FORMAT:
        return f"try_to_date({text}, {literal(date_format)})"
    # Casting is about 3x faster than format parsing, but needs the regex to reject "2025-1-5 9:00".
    return (
        f"IF({text} RLIKE {literal(_ISO_DATE_PATTERN)}, try_cast({text} AS date), NULL)"
    )


def month_name(day: str) -> str:
    """Return the three-letter English month abbreviation, e.g. ``Jan``."""
    return nth(f"month({day})", MONTH_NAMES)


def month_label(day: str) -> str:
    """Format a date as its month and year, e.g. ``Jan 2025``."""
    return f"concat({month_name(day)}, ' ', lpad(year({day}), 4, '0'))"


def month_start(day: str) -> str:
    """Truncate a date to the first day of its month."""
    return f"trunc({day}, 'month')"


def month_index(day: str) -> str:
    """Return an index that increments by one each calendar month."""
    return f"(year({day}) * 12 + month({day}))"


def whole_seconds_between(start: str, end: str) -> str:
    """Return the seconds elapsed from one timestamp to a later one, rounded down."""
    return f"(({end} - {start}) div INTERVAL 1 SECOND)"


def utc_instant(timestamp: str) -> str:
    """Interpret a ``TIMESTAMP_NTZ`` as UTC. Watermarks and time windows require an instant."""
    return f"timestamp_micros(timestampdiff(MICROSECOND, TIMESTAMP_NTZ '1970-01-01', {timestamp}))"
