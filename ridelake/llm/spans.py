"""Places in texts as SQL expressions: where a pattern matches, and texts with places masked.

Spark's functions return what a pattern matches but not where, so places are
worked out from the lengths of the matches and of the gaps between them. All
offsets are code points. Time and memory stay in proportion to the text, also
for very long texts with a great many places.

Functions take and return SQL text. Large expressions are planned much sooner
that way than as columns, each part of which is a call to the JVM.
"""

from __future__ import annotations

#: Elements that are summed up one by one before sums are taken of sums.
_GROUP = 1000
#: Code points in each slice of a text that is read at many places.
_SLICE = 4096

PLACES = "array<struct<start: bigint, end: bigint, value: string>>"


def let(name: str, value: str, body: str) -> str:
    """``body`` with ``name`` standing for a value that is worked out once, however often ``body`` uses it."""
    return f"get(transform(array({value}), {name} -> {body}), 0)"


def _totals(values: str) -> str:
    return (
        f"aggregate({values}, CAST(array() AS array<bigint>), "
        "(sums, item) -> array_append(sums, item + coalesce(get(sums, size(sums) - 1), 0L)))"
    )


def running_totals(values: str) -> str:
    """The sum of the first element, of the first two, and so on, of an array of longs."""
    groups = f"transform(sequence(0, (size(terms) - 1) div {_GROUP}), i -> {_totals(f'slice(terms, int(i) * {_GROUP} + 1, {_GROUP})')})"
    joined = "flatten(transform(sets, (own, i) -> transform(own, item -> item + coalesce(get(ends, i - 1), 0L))))"
    joined = let("sets", groups, let("ends", _totals("transform(sets, own -> get(own, size(own) - 1))"), joined))
    return let("terms", values, f"CASE WHEN size(terms) > {_GROUP} THEN {joined} ELSE {_totals('terms')} END")


def places(text: str, pattern: str) -> str:
    """Where a pattern that never matches nothing matches: an array of start, end (exclusive) and value."""
    lengths = f"zip_with(split({text}, r'{pattern}', -1), found, (gap, hit) -> bigint(length(gap) + coalesce(length(hit), 0)))"
    located = (
        f"slice(zip_with({running_totals(lengths)}, found, (ended, hit) -> "
        "named_struct('start', ended - length(hit), 'end', ended, 'value', hit)), 1, size(found))"
    )
    return let(
        "found",
        f"regexp_extract_all({text}, r'{pattern}', 0)",
        f"CASE WHEN size(found) > 0 THEN {located} ELSE CAST(array() AS {PLACES}) END",
    )


def slices(text: str) -> str:
    """The text in slices, for :func:`part`."""
    return f"regexp_extract_all({text}, r'(?s).{{1,{_SLICE}}}', 0)"


def part(sliced: str, start: str, end: str) -> str:
    """The text from ``start`` to ``end``, read from its :func:`slices` around there only."""
    first = f"(({start}) div {_SLICE})"
    near = f"array_join(slice({sliced}, int({first} + 1), int(({end} - 1) div {_SLICE} - {first} + 1)), '')"
    return f"CASE WHEN {end} > {start} THEN substring({near}, int({start} - {first} * {_SLICE} + 1), int({end} - ({start}))) ELSE '' END"


def masked(text: str, spans: str, mask: str) -> str:
    """The text with ``mask`` of each span (called ``span``) in its place. ``spans`` must be in order and apart.

    If masks are as long as their spans, all other places stay where they are.
    """
    gap = part("sliced", "coalesce(get(spots, i - 1).end, 0L)", "span.start")
    rest = part("sliced", "get(spots, size(spots) - 1).end", "length(old)")
    covered = f"concat(array_join(transform(spots, (span, i) -> concat({gap}, {mask})), ''), {rest})"
    covered = f"CASE WHEN size(spots) > 0 THEN {let('sliced', slices('old'), covered)} ELSE old END"
    return let("old", text, let("spots", spans, covered))
