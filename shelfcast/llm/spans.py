"""Column expressions for arrays of spans: structs of ``kind``, ``start`` and an exclusive ``end``.

Offsets are measured in code points, and each text's spans are sorted by start offset.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfcast.llm.expressions import array_scan, let


def redact_spans(text: Column, spans: Column) -> Column:
    """Replace each span with ``[KIND]``. Overlapping spans are merged and use the first's kind."""

    def build_redacted_text(chars: Column, max_ends: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            return F.concat_ws("", F.slice(chars, start + 1, end - start))

        def render_segment(span: Column, i: Column) -> Column:
            prev_end = F.coalesce(F.get(max_ends, i - 1), F.lit(0))
            placeholder = F.format_string("[%s]", F.upper(span.kind))
            return F.when(
                span.start >= prev_end,
                F.concat(slice_text(prev_end, span.start), placeholder),
            )

        suffix = slice_text(F.element_at(max_ends, -1), F.size(chars))
        return F.concat_ws("", F.transform(spans, render_segment), suffix)

    running_max_ends = array_scan(spans["end"], F.greatest)
    redacted_text = let(
        F.split(text, ""),
        lambda chars: let(
            running_max_ends, lambda ends: build_redacted_text(chars, ends)
        ),
    )
    return F.when(F.size(spans) > 0, redacted_text).otherwise(text)


def span_report_columns(spans: Column, base_kinds: Sequence[str]) -> list[Column]:
    """Build flat columns for auditing a scan without exposing the matched values.

    Returns ``n_<kind>`` for each base kind, ``base_sha256`` over the spans of those kinds, and all
    ``spans`` as comma-separated ``kind:start:end``.
    """

    def format_spans(selected_spans: Column) -> Column:
        formatted = F.transform(
            selected_spans,
            lambda span: F.concat_ws(":", span.kind, span.start, span.end),
        )
        return F.array_join(formatted, ",")

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter(spans, lambda span: span.kind.isin(*kinds))

    return [
        *(
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        F.sha2(format_spans(filter_by_kind(*base_kinds)), 256).alias("base_sha256"),
        format_spans(spans).alias("spans"),
    ]
