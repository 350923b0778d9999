"""Split large CSV files into records in parallel, even when fields contain line breaks.

A line with an odd number of quotes either starts or ends a multiline record, and starts and ends
alternate within a file. Only these few boundary lines need to be sorted to find where records end,
and only the lines of multiline records are shuffled for concatenation.
"""

from pyspark.sql import DataFrame, SparkSession

from duebook.functions.expressions import derive, aliased_columns
from duebook.operators.grouping import SkewAwareGrouping, join_lookup
from duebook.operators.ordered import OrderedGroups
from duebook.sources.scratch import materialize

_BLOCK_KEYS = ["file_name", "block"]
_LINE_KEYS = ["file_name", "line_no"]


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Return the ``file_name``, starting ``line_no`` and ``text`` of each CSV record.

    Records end in LF or CRLF, and empty records are skipped. Any field that contains a quote must
    itself be quoted. An unclosed quote fails the read.
    """
    # Materialize the lines because Spark may split a file into different blocks on each read.
    raw_lines = materialize(
        spark.read.text(path, lineSep="\n").select(
            *aliased_columns(
                file_name="_metadata.file_path",
                block="_metadata.file_block_start",
                place="monotonically_increasing_id()",
                is_odd="""(octet_length(value) - octet_length(replace(value, '"'))) % 2 = 1""",
                text="value",
            )
        )
    )
    prior_line_count = (
        "sum(count(*)) OVER (PARTITION BY file_name ORDER BY block) - count(*)"
    )
    offsets = raw_lines.groupBy(*_BLOCK_KEYS).agg(
        *aliased_columns(shift=f"{prior_line_count} + 1 - min(place)")
    )
    lines = derive(
        join_lookup(raw_lines, materialize(offsets), _BLOCK_KEYS),
        line_no="place + shift",
    )

    multiline_keys = materialize(
        _find_multiline_record_lines(lines.where("is_odd").select(*_LINE_KEYS))
    )
    single_line_records = lines.join(multiline_keys, _LINE_KEYS, "left_anti").select(
        *_LINE_KEYS, "text"
    )
    sorted_lines_expr = "sort_array(collect_list(struct(line_no, text))).text"
    multiline_records = (
        lines.join(multiline_keys, _LINE_KEYS)
        .groupBy("file_name", "first_line")
        .agg(*aliased_columns(text=rf"array_join({sorted_lines_expr}, '\n')"))
    )
    strip_cr_expr = r"IF(endswith(text, '\r'), left(text, length(text) - 1), text)"
    return derive(
        single_line_records.union(multiline_records), text=strip_cr_expr
    ).where("text != ''")


def _find_multiline_record_lines(boundary_lines: DataFrame) -> DataFrame:
    """Map each line of a multiline record to that record's ``first_line``."""
    unclosed_quote_error = "raise_error(format_string('Unclosed quote in %s, line %d', file_name, line_no))"
    return (
        OrderedGroups.of(
            boundary_lines,
            SkewAwareGrouping.measure(boundary_lines, "file_name"),
            "line_no",
        )
        .with_running_sums(turn="1")
        .with_next(last_line="line_no")
        .rows.where("turn % 2 = 1")
        .select(
            "file_name",
            *aliased_columns(
                first_line="line_no",
                line_no=f"explode(sequence(line_no, coalesce(last_line, {unclosed_quote_error})))",
            ),
        )
    )
