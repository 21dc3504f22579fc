"""Document fingerprints as invertible Bloom lookup tables (IBLTs) of paragraphs, in pure SQL.

A sketch has three hash tables, and each paragraph digest is inserted into one cell per table. A
cell holds a count, the XOR of its digests and the XOR of their checksums. Subtracting two sketches
cancels all paragraphs shared by both versions. The difference is then decoded by peeling: a pure
cell (one with a single digest) yields that digest, and removing it from its other cells exposes
more pure cells (Goodrich and Mitzenmacher, 2011; Eppstein et al., 2011).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, struct

from wattmart.llm.columns import let_sql, with_struct_fields

NUM_HASH_TABLES = 3

# Cells per table in a fingerprint, enough to decode up to about fifteen differing paragraphs.
FINGERPRINT_WIDTH = 8

# Each retry triples the width. The final width exceeds what any string's paragraphs could fill.
_WIDTH_GROWTH_FACTOR = 3
_MAX_RETRIES = 17

# Peeling takes log log n passes unless a sketch is nearly full, in which case a retry is cheaper.
_MAX_PASSES = 12

_EMPTY_CELL = "named_struct('count', 0, 'digests', 0L, 'checks', 0)"
_EMPTY_DIGESTS = "cast(array() AS array<bigint>)"
_LOW_BITS_MASK = 2**32 - 1


def paragraphs_sql(text: str) -> str:
    """Build SQL that splits a text into paragraphs: its trimmed, non-blank lines."""
    lines = rf"transform(split(nvl({text}, ''), '\n'), line -> btrim(line, ' \t\r'))"
    return f"filter({lines}, line -> line != '')"


def _digests_sql(text: str) -> str:
    return f"array_distinct(transform({paragraphs_sql(text)}, line -> xxhash64(line)))"


def _sketch_sql(digests: str, width: str, sign: str = "1") -> str:
    """Build SQL for the sketch cells of a digest array, counting each digest ``sign`` times.

    Each entry stores a cell index in its high bits. Its low bits hold either 0, marking the cell
    header, or a digest's one-based position ``k``, which ``sign`` may reference. Sorting groups
    the entries by cell.
    """
    entries = (
        f"""transform({digests}, (digest, at) ->
            shiftleft({table} * {width} + pmod(xxhash64({table}, digest), {width}), 32) + at + 1)"""
        for table in range(NUM_HASH_TABLES)
    )
    digest = f"element_at({digests}, k)"
    updated_cell = f"""named_struct(
        'count', cell.count + {sign},
        'digests', cell.digests ^ {digest},
        'checks', cell.checks ^ hash({digest}))"""
    return let_sql(
        f"""transform(slice(heads, 2, {NUM_HASH_TABLES} * {width}), (next, at) -> if(
            next = heads[at] + 1,
            {_EMPTY_CELL},
            aggregate(
                slice(places, heads[at] + 2, next - heads[at] - 1),
                {_EMPTY_CELL},
                (cell, k) -> {updated_cell})))""",
        places=f"""transform(
            sort_array(concat(
                sequence(0L, shiftleft(bigint({NUM_HASH_TABLES} * {width}), 32), {_LOW_BITS_MASK + 1}L),
                {", ".join(entries)})),
            entry -> int(entry & {_LOW_BITS_MASK}))""",
        heads="filter(sequence(0, size(places) - 1), at -> places[at] = 0)",
    )


def _subtract_sketches_sql(left: str, right: str) -> str:
    return f"""zip_with({left}, {right}, (one, other) -> named_struct(
        'count', one.count - other.count,
        'digests', one.digests ^ other.digests,
        'checks', one.checks ^ other.checks))"""


def _decode_difference_sql(difference: str) -> str:
    """Build SQL that decodes the digests unique to each sketch, with a ``complete`` flag."""

    def pure_cell_digests_sql(count: int) -> str:
        is_pure = f"cell.count = {count} AND cell.checks = hash(cell.digests)"
        return f"array_distinct(filter(state.cells, cell -> {is_pure}).digests)"

    peeled_sketch = _sketch_sql("freed", "width", sign="if(k <= size(first), 1, -1)")
    # The accumulator is copied on every pass, so null out the cells once nothing can be peeled.
    peeling_pass = let_sql(
        f"""named_struct(
            'cells', if(size(freed) > 0, {_subtract_sketches_sql("state.cells", peeled_sketch)}, NULL),
            'removed', concat(state.removed, first),
            'added', concat(state.added, second),
            'complete', size(freed) = 0 AND forall(
                state.cells, cell -> cell.count = 0 AND cell.digests = 0 AND cell.checks = 0))""",
        first=pure_cell_digests_sql(1),
        second=pure_cell_digests_sql(-1),
        freed="concat(first, second)",
        width=f"size(state.cells) DIV {NUM_HASH_TABLES}",
    )
    return f"""aggregate(
        sequence(1, {_MAX_PASSES}),
        named_struct(
            'cells', {difference}, 'removed', {_EMPTY_DIGESTS}, 'added', {_EMPTY_DIGESTS},
            'complete', false),
        (state, pass) -> if(state.cells IS NULL, state, {peeling_pass}),
        state -> named_struct(
            'complete', state.complete,
            'removed', sort_array(state.removed),
            'added', sort_array(state.added)))"""


def _serialise_sketch_sql(cells: str) -> str:
    cell = (
        "concat_ws('.', cell.count, hex(cell.digests), hex(cell.checks & 4294967295))"
    )
    return (
        f"array_join(transform({cells}, cell -> if(cell.count = 0, '', {cell})), ',')"
    )


def _deserialise_sketch_sql(fingerprint: str) -> str:
    cell = let_sql(
        """named_struct(
            'count', int(fields[0]),
            'digests', bigint(conv(fields[1], 16, -10)),
            'checks', int(shiftright(shiftleft(bigint(conv(fields[2], 16, 10)), 32), 32)))""",
        fields="split(cell, '[.]')",
    )
    return f"transform(split({fingerprint}, ','), cell -> if(cell = '', {_EMPTY_CELL}, {cell}))"


def with_sketch(
    documents: DataFrame,
    text: str = "text",
    output_col: str = "sketch",
    width: int = FINGERPRINT_WIDTH,
) -> DataFrame:
    """Add a struct with a text's ``fingerprint``, its ``cells`` and its paragraphs' ``digests``.

    The fingerprint is the cells serialised as a string, whose size doesn't grow with the text. It
    depends only on the set of paragraphs, ignoring order and duplicates, so null, empty and blank
    texts have the same fingerprint. Duplicate rows are preserved, an existing ``output_col`` is
    overwritten, and empty input returns no rows.
    """
    sketch = let_sql(
        f"named_struct('fingerprint', {_serialise_sketch_sql('cells')}, 'cells', cells, 'digests', own)",
        own=_digests_sql(text),
        cells=_sketch_sql("own", str(width)),
    )
    return with_struct_fields(documents, struct(expr(sketch).alias(output_col)))


def with_difference(
    df: DataFrame, old_col: str, new_col: str, output_col: str = "difference"
) -> DataFrame:
    """Add a struct that compares two equal-width sketches built by ``with_sketch``.

    ``removed`` and ``added`` are the sorted digests unique to the old and new version respectively.
    ``likeness`` is the Jaccard similarity of their paragraph sets, or 1 if both are empty.
    If the fingerprints are too small to decode, wider sketches are built from the digests until
    decoding succeeds, so the result is always complete; ``width`` is the final width used. The
    result is null if either sketch is null. All rows are preserved, and an existing
    ``output_col`` is overwritten.
    """
    wider_difference = _subtract_sketches_sql(
        _sketch_sql("olds", "wider"), _sketch_sql("news", "wider")
    )
    retry = let_sql(
        f"named_struct('width', wider, 'found', {_decode_difference_sql(wider_difference)})",
        # The difference in paragraph counts is a lower bound on the number of differing paragraphs.
        wider=f"greatest(attempt.width * {_WIDTH_GROWTH_FACTOR}, abs(size(olds) - size(news)) DIV 2)",
    )
    comparison = let_sql(
        """named_struct(
            'removed', last.found.removed,
            'added', last.found.added,
            'likeness', nvl(try_divide(
                size(olds) - size(last.found.removed), size(olds) + size(last.found.added)), 1D),
            'width', last.width)""",
        pair=f"array({old_col}, {new_col})",
        olds="pair[0].digests",
        news="pair[1].digests",
        last=f"""aggregate(
            sequence(1, {_MAX_RETRIES}),
            named_struct(
                'width', size(pair[0].cells) DIV {NUM_HASH_TABLES},
                'found', {_decode_difference_sql(_subtract_sketches_sql("pair[0].cells", "pair[1].cells"))}),
            (attempt, turn) -> if(attempt.found.complete, attempt, {retry}))""",
    )
    widths_match = f"size({old_col}.cells) = size({new_col}.cells)"
    guarded_comparison = f"""CASE
        WHEN {old_col} IS NULL OR {new_col} IS NULL THEN NULL
        WHEN {widths_match} THEN {comparison}
        ELSE raise_error('Sketches of different widths cannot be subtracted') END"""
    return with_struct_fields(df, struct(expr(guarded_comparison).alias(output_col)))


def with_fingerprint_difference(
    df: DataFrame, old_col: str, new_col: str, output_col: str = "difference"
) -> DataFrame:
    """Like ``with_difference``, but uses only two stored fingerprints and so cannot retry.

    The struct has ``removed``, ``added`` and ``complete``. If ``complete`` is false, the versions
    differ too much for this width or a fingerprint is null, and the lists are partial.
    """
    decoded = let_sql(
        _decode_difference_sql(
            _subtract_sketches_sql(
                _deserialise_sketch_sql("pair[0]"), _deserialise_sketch_sql("pair[1]")
            )
        ),
        pair=f"array({old_col}, {new_col})",
    )
    return with_struct_fields(df, struct(expr(decoded).alias(output_col)))


def paragraphs_with_digests_sql(text: str, digests: str) -> str:
    """Build SQL that selects the paragraphs matching ``digests``, to show what an edit changed."""
    return f"filter({paragraphs_sql(text)}, line -> array_contains({digests}, xxhash64(line)))"
