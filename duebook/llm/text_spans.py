"""Native Spark SQL expressions to find and replace text spans, using 0-based code point offsets.

All expressions are subquadratic in the number of spans and require no shuffle.
"""

from duebook.functions.expressions import literal
from duebook.llm.corpus import let


def match_spans(
    text: str, pattern: str, predicate: str = "true", excerpt: str | None = None
) -> str:
    """Build SQL for the ``start`` and exclusive ``end`` of each leftmost, non-overlapping match.

    ``predicate`` filters on ``found``, the matched text. Spark does not expose match offsets, so
    they are computed from the lengths of the matches and the gaps between them.

    If given, ``excerpt`` is searched instead and must have the same matches as the text. The full
    text is then read only if there is a match to locate.
    """
    regex = literal(pattern)
    gaps = f"slice(split({text}, {regex}), 1, size(matches))"
    offset_deltas = (
        f"zip_with({gaps}, matches, (gap, found) -> length(gap) + length(found))"
    )
    span = f"IF({predicate}, struct(stop - length(found) AS start, stop AS end), NULL)"
    spans = f"zip_with(matches, {prefix_scan(offset_deltas, '{0} + {1}')}, (found, stop) -> {span})"
    filtered_spans = f"filter({spans}, span -> span IS NOT NULL)"
    return let(
        "matches",
        f"regexp_extract_all({excerpt or text}, {regex}, 0)",
        f"IF(exists(matches, found -> {predicate}), {filtered_spans}, array())",
    )


def replace_spans(text: str, spans: str, replacement: str) -> str:
    """Build SQL to replace ``spans``, which must be sorted by ``start``. Overlaps are merged."""

    # UTF-32 is fixed-width, so slicing needs no scan of the preceding text. The decoder strips one
    # byte order mark (BOM), so prepend one to each slice to preserve any BOM in the text itself.
    def slice_text(start: str, end: str) -> str:
        byte_slice = f"substring(wide, 4 * {start} + 1, 4 * ({end} - {start}))"
        return f"decode(X'0000FEFF' || {byte_slice}, 'UTF-32')"

    prev_end = "IF(number = 0, 0, reach[number - 1])"
    segment = f"{slice_text(prev_end, 'span.start')} || {literal(replacement)}"
    segments = f"transform({spans}, (span, number) -> IF(span.start < {prev_end}, '', {segment}))"
    suffix = slice_text("element_at(reach, -1)", "int(length(wide) / 4)")
    replaced = let(
        "reach",
        prefix_scan(f"{spans}.end", "greatest({0}, {1})"),
        let(
            "wide",
            f"encode({text}, 'UTF-32')",
            f"array_join({segments}, '') || {suffix}",
        ),
    )
    return f"IF(size({spans}) > 0, {replaced}, {text})"


def prefix_scan(values: str, combine: str) -> str:
    """Build SQL for an inclusive prefix scan (Hillis-Steele) over a non-empty array."""
    combined = combine.format("partial[place - stride]", "own")
    strides = (
        "transform(sequence(0, int(log2(size(items)))), power -> shiftleft(1, power))"
    )
    step = f"transform(partial, (own, place) -> IF(place < stride, own, {combined}))"
    return let(
        "items", values, f"aggregate({strides}, items, (partial, stride) -> {step})"
    )
