"""Parse CSV exports with differing headers, given as rows of file name, line number and text.

Each record is one line. Fields are separated by commas and may be enclosed in double quotes, with
inner quotes doubled. Lines are parsed independently, so a file of any size is parsed in parallel.
"""

from pyspark.sql import DataFrame, SparkSession

from duebook.functions.dates import parse_date
from duebook.functions.expressions import (
    array_literal,
    derive,
    first_match,
    literal,
    aliased_columns,
)
from duebook.operators.grouping import SkewAwareGrouping, join_lookup
from duebook.operators.ordered import OrderedGroups
from duebook.schema import (
    AMOUNT_COLUMNS,
    MONEY_TYPE,
    REQUIRED_COLUMNS,
    TYPED_INVOICE_SCHEMA,
)
from duebook.sizing import repartition_if_small

_QUOTED_FIELD_PATTERN = '"(?:[^"]++|"")*+"'
_FIELD_PATTERN = f'(?:{_QUOTED_FIELD_PATTERN}|[^",]*+)'
_VALID_LINE_PATTERN = literal(rf"^{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z")
_FIELD_AND_COMMA_PATTERN = literal(f"({_QUOTED_FIELD_PATTERN}|[^,]*+),")
_AMOUNT_PATTERN = literal(r"^-?[0-9]{1,16}(\.[0-9]{1,2})?\z")
_INTEGER_PATTERN = literal(r"^[0-9]{1,9}\z")
_BOOLEAN_PATTERN = literal(r"(?i)^(true|false)\z")
_BYTE_ORDER_MARK = literal("\N{ZERO WIDTH NO-BREAK SPACE}")
_LINE_WITHOUT_BOM = (
    f"IF(startswith(line_text, {_BYTE_ORDER_MARK}), substr(line_text, 2), line_text)"
)


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read text files as rows of ``file_name`` (the full path), ``line_no`` and ``line_text``."""
    lines = spark.read.text(path).selectExpr(
        "_metadata.file_path AS file_name",
        "_metadata.file_block_start AS block",
        "monotonically_increasing_id() AS place_in_block",
        "value AS line_text",
    )
    return (
        OrderedGroups.of(
            lines,
            SkewAwareGrouping.measure(lines, "file_name"),
            "block",
            "place_in_block",
        )
        .with_running_sums(line_no="1")
        .rows.selectExpr("file_name", "int(line_no) AS line_no", "line_text")
    )


def check_headers(lines: DataFrame) -> DataFrame:
    """Return one row per file with its header's validity and any missing required columns."""
    missing = f"coalesce(missing, {array_literal(REQUIRED_COLUMNS)})"
    validation_columns = aliased_columns(
        is_valid=f"size({missing}) = 0",
        missing_count=f"size({missing})",
        missing_columns=f"array_join({missing}, ',')",
    )
    files = lines.select("file_name").distinct()
    return files.join(_parse_headers(lines), "file_name", "left").select(
        "file_name", *validation_columns
    )


def parse_records(lines: DataFrame) -> DataFrame:
    """Parse the records of all files with a valid header into the 27 typed invoice columns.

    Invalid records have a ``reason`` and keep their ``line_text``; both are null for valid
    records. Empty lines and repeated headers are skipped.
    """
    field_indexes = f"transform({array_literal(TYPED_INVOICE_SCHEMA)}, name -> int(array_position(names, name)) - 1)"
    valid_headers = (
        _parse_headers(lines)
        .where("size(missing) = 0")
        .select(
            "file_name",
            "header",
            *aliased_columns(width="size(names)", places=field_indexes),
        )
    )
    data_lines = repartition_if_small(lines.where("line_no != 1 AND line_text != ''"))
    field_exprs = {
        name: f"get(fields, places[{index}])"
        for index, name in enumerate(TYPED_INVOICE_SCHEMA)
    }
    has_bad_quoting = (
        f"{_has_quote('line_text')} AND line_text NOT RLIKE {_VALID_LINE_PATTERN}"
    )
    rejection_reason = first_match(
        [
            (has_bad_quoting, "'bad_quoting'"),
            ("size(fields) != width", "'wrong_field_count'"),
            *[
                (f"{name} NOT RLIKE {_AMOUNT_PATTERN}", literal(f"bad_{name}"))
                for name in AMOUNT_COLUMNS
            ],
        ]
    )
    cast_exprs = {
        name: _cast_text(name, sql_type)
        for name, sql_type in TYPED_INVOICE_SCHEMA.items()
    }
    return (
        join_lookup(data_lines, valid_headers, ["file_name"])
        .where(f"{_LINE_WITHOUT_BOM} != header")
        .transform(derive, fields=_split_fields("line_text"))
        .transform(derive, **field_exprs)
        .transform(derive, reason=rejection_reason)
        .select(
            "file_name",
            "line_no",
            *aliased_columns(
                **cast_exprs, line_text="IF(reason IS NULL, NULL, line_text)"
            ),
            "reason",
        )
    )


def _parse_headers(lines: DataFrame) -> DataFrame:
    return (
        lines.where("line_no = 1")
        .select("file_name", *aliased_columns(header=_LINE_WITHOUT_BOM))
        .transform(derive, names=_split_fields("header"))
        .transform(
            derive, missing=f"array_except({array_literal(REQUIRED_COLUMNS)}, names)"
        )
    )


def _has_quote(line: str) -> str:
    return f"""contains({line}, '"')"""


def _split_fields(line: str) -> str:
    """Build SQL to split a line into unquoted fields, null if empty. Lines without quotes use a plain split."""
    raw_fields = (
        f"IF({_has_quote(line)},"
        f" regexp_extract_all({line} || ',', {_FIELD_AND_COMMA_PATTERN}), split({line}, ','))"
    )
    unquoted_value = first_match(
        [
            ("""raw IN ('', '""')""", "NULL"),
            (
                """startswith(raw, '"') AND endswith(raw, '"')""",
                """replace(substr(raw, 2, length(raw) - 2), '""', '"')""",
            ),
        ],
        otherwise="raw",
    )
    return f"transform({raw_fields}, raw -> {unquoted_value})"


def _cast_text(column: str, sql_type: str) -> str:
    conversions = {
        "string": column,
        "date": parse_date(column),
        "int": f"IF({column} RLIKE {_INTEGER_PATTERN}, int({column}), NULL)",
        "boolean": f"IF({column} RLIKE {_BOOLEAN_PATTERN}, boolean({column}), NULL)",
        MONEY_TYPE: f"IF(reason IS NULL, try_cast({column} AS {MONEY_TYPE}), NULL)",
    }
    return conversions[sql_type]
