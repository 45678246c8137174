"""SQL expression builders for finding, scoring and replacing text spans within a row.

A span has a `kind`, a `start` and an exclusive `stop`, as zero-based code point offsets. Everything
runs in the JVM without a shuffle, in roughly linear time regardless of the number of spans.

Long expressions appear only as arguments of plain functions. At a bracket, `CASE` or `struct`,
Spark's parser looks ahead to the end and retains several kilobytes per token for its lifetime.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from firmtrail.functions.text import comma_separated, literal

CONTEXT_CHARACTERS = 32


def let(body: str, /, **bindings: str) -> str:
    """Evaluate each binding once, in order, and then `body`, which may reference them by name."""
    for name, value in reversed(bindings.items()):
        body = f"transform(array({value}), {name} -> {body})[0]"
    return body


def array_sum(array: str, lambda_expr: str) -> str:
    """Apply the SQL lambda `lambda_expr` to each element and sum the results as a double."""
    return f"aggregate(transform({array}, {lambda_expr}), 0D, (so_far, term) -> so_far + term)"


def prefix_scan(array: str, combine_expr: str) -> str:
    """Compute an inclusive prefix scan, where `combine_expr` combines `earlier` and `own`.

    Uses log n passes with a doubling stride, since appending to an array would copy it n times.
    """
    combined = let(combine_expr, earlier="scan[place - reach]")
    scan_pass = f"transform(scan, (own, place) -> if(place < reach, own, {combined}))"
    strides = (
        "transform(sequence(0, int(log2(size(items) + 1))), pass -> shiftleft(1, pass))"
    )
    return let(
        f"aggregate({strides}, items, (scan, reach) -> {scan_pass})", items=array
    )


def find_match_spans(
    text: str, kind: str, pattern: str, precondition: str = "true"
) -> str:
    """Find the leftmost non-overlapping matches of `pattern`, which must not match an empty string.

    Each match is a span with its `value` and the context `before` and `after` it, truncated at
    adjacent matches. `precondition` is a cheap check that must hold for every text with a match.
    """
    regex = literal(pattern)
    span = (
        f"struct({literal(kind)} AS kind, stops[nth] - length(hit) AS start, stops[nth] AS stop,"
        f" hit AS value, substr(gaps[nth], -{CONTEXT_CHARACTERS}) AS before,"
        f" substr(gaps[nth + 1], 1, {CONTEXT_CHARACTERS}) AS after)"
    )
    match_spans = let(
        f"transform(hits, (hit, nth) -> {span})",
        hits=f"regexp_extract_all({text}, {regex}, 0)",
        gaps=f"if(size(hits) = 0, array(), split({text}, {regex}))",
        stops=prefix_scan(
            "transform(hits, (hit, nth) -> length(gaps[nth] || hit))", "earlier + own"
        ),
    )
    return f"if({precondition}, {match_spans}, array())"


def as_spans(found: str, is_base: bool, confidence: str = "1D") -> str:
    """Map each match, bound as `hit`, to `kind`, `start`, `stop`, `is_base` and `confidence`."""
    return (
        f"transform({found}, hit -> named_struct('kind', hit.kind, 'start', hit.start,"
        f" 'stop', hit.stop, 'is_base', {is_base}, 'confidence', {confidence}))"
    )


def concat_arrays(arrays: Iterable[str]) -> str:
    """Concatenate array expressions."""
    return f"concat({comma_separated(arrays)})"


def kind_index(kind: str, kinds: Sequence[str]) -> str:
    """Look up the one-based index of `kind` in `kinds`."""
    return f"array_position(array({comma_separated(map(literal, kinds))}), {kind})"


def sort_spans(spans: str, *keys: str) -> str:
    """Sort spans by `keys`, which are SQL expressions over `span`."""
    fields = comma_separated(f"{key} AS key_{n}" for n, key in enumerate(keys))
    return (
        f"sort_array(transform({spans}, span -> struct({fields}, span AS span))).span"
    )


def drop_contained_spans(spans: str) -> str:
    """Sort spans by start offset and drop non-base spans contained in another span."""
    return let(
        "filter(ordered, (span, nth) -> span.is_base OR nth = 0 OR span.stop > reached[nth - 1])",
        **_sorted_span_bindings(spans),
    )


def redact_text(text: str, spans: str) -> str:
    """Replace each span with `[KIND]`. Overlapping spans are merged and use the first's kind."""

    # UTF-32 is fixed-width, so a code point can be indexed without scanning the text. The decoder
    # strips one leading byte-order mark, so prepend one that is not part of the text.
    def slice_text(start: str, stop: str) -> str:
        byte_slice = f"substr(wide, 4 * {start} + 1, 4 * ({stop} - {start}))"
        return f"decode(concat(X'0000FEFF', {byte_slice}), 'UTF-32')"

    tag = "'[' || upper(span.kind) || ']'"
    prefix_and_tag = let(
        f"if(span.start < done, '', {slice_text('done', 'span.start')} || {tag})",
        done="if(nth = 0, 0, reached[nth - 1])",
    )
    suffix = slice_text("array_max(reached)", f"length({text})")
    redacted = let(
        f"array_join(transform(ordered, (span, nth) -> {prefix_and_tag}), '') || {suffix}",
        wide=f"encode({text}, 'UTF-32')",
        **_sorted_span_bindings("chosen"),
    )
    return let(f"if(size(chosen) = 0, {text}, {redacted})", chosen=spans)


def _sorted_span_bindings(spans: str) -> dict[str, str]:
    """Return bindings for the spans sorted by start (longest first) and the running max `stop`."""
    return {
        "ordered": sort_spans(
            spans, "span.start", "-span.stop", "NOT span.is_base", "-span.confidence"
        ),
        "reached": prefix_scan("ordered.stop", "greatest(earlier, own)"),
    }
