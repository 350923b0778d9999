"""String expressions. Whitespace means Unicode whitespace, including tabs and no-break spaces."""

from duebook.functions.expressions import literal

_VISIBLE_CHARACTER = literal(r"(?U)\S")
_NOT_ASCII_ALPHANUMERIC = literal(r"\P{Alnum}")
_OUTER_WHITE_SPACE = literal(r"(?U)^\s+|(?<!\s)\s+\z")


def has_content(text: str) -> str:
    """Check whether the text contains a non-whitespace character. Null input yields null."""
    return f"({text} RLIKE {_VISIBLE_CHARACTER})"


def strip(text: str) -> str:
    """Remove leading and trailing whitespace."""
    return f"regexp_replace({text}, {_OUTER_WHITE_SPACE}, '')"


def match_key(text: str) -> str:
    """Normalize text to uppercase ASCII letters and digits for matching, or null if it has none."""
    return f"nullif(upper(regexp_replace({text}, {_NOT_ASCII_ALPHANUMERIC}, '')), '')"
