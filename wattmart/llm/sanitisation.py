"""Information-theoretic sanitisation in pure SQL, based on Sánchez and Batet (2016).

Masking an e-mail address is not enough if a name that always co-occurs with it stays in the text.
An entity c has information content IC(c) = -log p(c), of which a term t discloses
PMI(c; t) = log(p(c, t) / (p(c) p(t))). The ratio PMI / IC is the term's *disclosure*: 0 if the term
is independent of the entity, and 1 if it never occurs without it. Probabilities are fractions of
all documents, and a term co-occurs with an entity if it appears within a window around a mention.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    count,
    count_distinct,
    expr,
    least,
    make_valid_utf8,
    map_from_entries,
    monotonically_increasing_id,
    struct,
    xxhash64,
)

from wattmart.functions import alias_expressions, strings_sql
from wattmart.llm.columns import (
    utf32_substring_sql,
    let_sql,
    prefix_scan_sql,
    unused_column_prefix,
    text_or_empty,
    with_struct_fields,
)
from wattmart.llm.personal_data import (
    DETECTORS,
    Detector,
    transform_matches_sql,
    transform_mentions_sql,
)
from wattmart.llm.tables import WorkingTables, read_documents, materialise
from wattmart.operators.placement import MAX_BROADCAST_ROWS, broadcast_if_small

TERM_KIND = "term"

_TERM_CHARACTER = r"\p{L}\p{M}\p{N}"
_TERM = f"[{_TERM_CHARACTER}]++"
_TERM_START = f"[^{_TERM_CHARACTER}][{_TERM_CHARACTER}]"
_WITHIN_TERM = f"[{_TERM_CHARACTER}]{{2}}"


@dataclass(frozen=True)
class DisclosurePolicy:
    """The entities to protect and the disclosure thresholds for related terms.

    ``protected`` lists entities beyond the four kinds of personal data, such as diagnoses. A term
    is generalised if its disclosure is at least ``generalise_from``, and removed if it is at least
    ``remove_from``. It must also appear within ``window`` terms of the entity in at least
    ``min_contexts`` distinct contexts. Otherwise a single co-occurrence would flag any rare word,
    and duplicate passages would count as extra evidence.
    """

    protected: tuple[str, ...] = ()
    generalise_from: float = 0.95
    remove_from: float = 1.0
    window: int = 8
    min_contexts: int = 3

    @property
    def detectors(self) -> tuple[Detector, ...]:
        """The personal data detectors, plus one for the ``protected`` entities, if any."""
        if not self.protected:
            return DETECTORS
        escaped_names = "|".join(
            "".join(rf"\x{{{ord(character):x}}}" for character in name)
            for name in sorted(self.protected, key=len, reverse=True)
        )
        pattern = (
            f"(?iu)(?<![{_TERM_CHARACTER}])(?:{escaped_names})(?![{_TERM_CHARACTER}])"
        )
        return *DETECTORS, Detector("entity", pattern)


def _terms_sql(text: str) -> str:
    return f"regexp_extract_all(lower({text}), {strings_sql(_TERM)}, 0)"


def _explode_terms(bodies: DataFrame) -> DataFrame:
    """Return ``row_key`` and the hashed ``term`` for each distinct term in each document."""
    terms_sql = f"explode_outer(array_distinct({_terms_sql('body')})) AS term"
    return bodies.selectExpr("row_key", terms_sql).withColumn("term", xxhash64("term"))


def _with_context_terms_sql(mentions: str, window: int) -> str:
    """Build SQL for each mention's ``kind``, ``entity`` and ``near`` (``window`` terms per side).

    A running count of the terms between mentions gives each mention's term offset in ``body``
    without rescanning the text. Terms that overlap the mention are excluded from its context.
    """

    def count_term_starts_sql(start: str, end: str) -> str:
        # ``wide`` has a leading space, so this substring includes the character before ``start``.
        substring = utf32_substring_sql("wide", start, f"({end} + 1)")
        return f"regexp_count(lower({substring}), {strings_sql(_TERM_START)})"

    boundary_chars = utf32_substring_sql("wide", "m.start", "(m.start + 2)")
    context_terms = let_sql(
        f"""transform(
            concat(
                reverse(slice(terms, greatest(before - {window}, 0) + 1, least(before, {window}))),
                slice(terms, up_to_end + 1, {window})),
            term -> xxhash64(term))""",
        before=f"started[i] - int({boundary_chars} RLIKE {strings_sql(_WITHIN_TERM)})",
        up_to_end=f"started[i] + {count_term_starts_sql('m.start', 'm.end')}",
    )
    terms_since_previous = count_term_starts_sql(
        "nvl(get(mentions, i - 1).start, 0)", "m.start"
    )
    mention_struct = (
        f"named_struct('kind', m.kind, 'entity', m.entity, 'near', {context_terms})"
    )
    with_context = let_sql(
        f"transform(mentions, (m, i) -> {mention_struct})",
        wide="encode(' ' || body, 'UTF-32')",
        terms=_terms_sql("body"),
        started=prefix_scan_sql(
            f"transform(mentions, (m, i) -> {terms_since_previous})"
        ),
    )
    return let_sql(
        f"if(size(mentions) > 0, {with_context}, array())",
        mentions=f"sort_array({mentions})",
    )


def _extract_mentions(bodies: DataFrame, policy: DisclosurePolicy) -> DataFrame:
    """Return one row per mention: its document's ``row_no``, ``kind``, ``entity`` and ``near``."""
    mention_struct = """named_struct(
        'start', start, 'end', end, 'kind', kind, 'entity', xxhash64(kind, entity))"""
    numbered = bodies.withColumn("row_no", monotonically_increasing_id())
    mentions_sql = _with_context_terms_sql(
        transform_mentions_sql(policy.detectors, mention_struct), policy.window
    )
    return numbered.selectExpr("row_no", f"inline({mentions_sql})")


def _row_key() -> Column:
    """Build a join key that includes ``doc_id`` to avoid skew from duplicate texts.

    Collisions are harmless: rows that share a key only search for each other's terms as well.
    """
    return xxhash64("doc_id", "text")


def _select_bodies(documents: DataFrame) -> DataFrame:
    body = make_valid_utf8(text_or_empty())
    return documents.select(_row_key().alias("row_key"), body.alias("body"))


def _compute_disclosures(
    documents: DataFrame, policy: DisclosurePolicy, tables: WorkingTables
) -> DataFrame:
    """Return the ``term`` and ``entity`` pairs whose ``disclosure`` reaches a policy threshold."""
    # PMI / IC = 1 + log p(c | t) / IC. An entity in every document has IC = 0: nothing to disclose.
    information_content = f"ln({documents.count()} / with_entity)"
    disclosure = expr(
        f"1 + try_divide(ln(least(with_both / with_term, 1)), {information_content})"
    )
    is_disclosing = disclosure >= min(policy.generalise_from, policy.remove_from)

    def count_documents_by(key: str, df: DataFrame) -> DataFrame:
        counts = df.groupBy(key).agg(count_distinct("row_no").alias(f"with_{key}"))
        return tables.lookup(counts.filter(col(f"with_{key}") >= policy.min_contexts))

    bodies = _select_bodies(documents)
    mentions = tables.store(_extract_mentions(bodies, policy))
    context_terms = mentions.selectExpr(
        "*", "xxhash64(near) AS context", "explode(near) AS term"
    )
    support_aggs = alias_expressions(
        with_both="count(DISTINCT row_no)", contexts="count(DISTINCT context)"
    )
    pairs = context_terms.groupBy("entity", "kind", "term").agg(*support_aggs)
    # Counting a term only within context windows gives a lower bound on its document frequency,
    # and so an upper bound on its disclosure. This prunes common words before the full count.
    candidates = tables.store(
        tables.store(
            pairs.filter(least("with_both", "contexts") >= policy.min_contexts)
        )
        .join(count_documents_by("entity", mentions), "entity")
        .join(count_documents_by("term", context_terms), "term")
        .filter(is_disclosing)
        .drop("with_term")
    )
    terms = _explode_terms(bodies)
    # Pre-filter the terms if the candidates fit in a broadcast. Otherwise the final join filters them.
    if candidates.count() <= MAX_BROADCAST_ROWS:
        terms = terms.join(broadcast(candidates.select("term")), "term", "semi")
    frequencies = tables.lookup(
        terms.groupBy("term").agg(count("*").alias("with_term"))
    )
    return (
        candidates.join(frequencies, "term")
        .filter(is_disclosing)
        .withColumn("disclosure", disclosure)
    )


def find_disclosing_terms(
    documents: DataFrame, policy: DisclosurePolicy = DisclosurePolicy()
) -> DataFrame:
    """Return each disclosing ``term`` with its highest ``disclosure`` and that entity's ``kind``.

    ``term`` is the ``xxhash64`` of the lower-case term, so the table holds no plaintext personal
    data. Counts cover all rows and are partially aggregated before the shuffle.
    """
    with WorkingTables(documents.sparkSession) as tables:
        return materialise(
            _compute_disclosures(documents, policy, tables)
            .groupBy("term")
            .agg(F.max(struct("disclosure", "kind")).alias("worst"))
            .select("term", "worst.*")
        )


def _with_substitutes(
    documents: DataFrame, disclosures: DataFrame, policy: DisclosurePolicy, name: str
) -> DataFrame:
    """Add a column mapping each document's disclosing terms to their substitutes (null if none)."""
    substitute = (
        f"if(disclosure >= {policy.remove_from}, '', '[' || upper(kind) || '_RELATED]')"
    )
    join_key = f"{name}_key"
    entries = collect_list(struct("term", "substitute"))
    with WorkingTables(documents.sparkSession) as tables:
        substitutes = tables.lookup(
            disclosures.selectExpr("term", f"{substitute} AS substitute")
        )
        matches = tables.store(
            _explode_terms(_select_bodies(documents))
            .join(substitutes, "term")
            .distinct()
        )
        substitute_maps = (
            matches.groupBy("row_key")
            .agg(map_from_entries(entries))
            .toDF(join_key, name)
        )
        substitute_maps = broadcast_if_small(
            materialise(substitute_maps), matches.count()
        )
    return (
        documents.withColumn(join_key, _row_key())
        .join(substitute_maps, join_key, "left")
        .drop(join_key)
    )


def _format_spans_sql(spans: str) -> str:
    return f"array_join(transform({spans}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')"


def _sanitise_sql(detectors: tuple[Detector, ...], substitutes_col: str) -> str:
    """Build SQL for the struct of sanitisation results for one row."""

    def span_sql(kind: str, substitute: str) -> str:
        return f"""named_struct(
            'start', start, 'shortness', -end, 'kind', {kind}, 'end', end, 'put', {substitute})"""

    substitute = f"try_element_at({substitutes_col}, xxhash64(lower(value)))"
    term_spans = transform_matches_sql(
        _TERM,
        span_sql(strings_sql(TERM_KIND), substitute),
        valid=f"{substitute} IS NOT NULL",
        hint=f"{substitutes_col} IS NOT NULL",
    )
    preceding_text = utf32_substring_sql(
        "wide", "nvl(get(cuts, i - 1).end, 0)", "s.start"
    )
    trailing_text = utf32_substring_sql(
        "wide", "element_at(cuts, -1).end", "length(body)"
    )
    sanitised_text = let_sql(
        f"array_join(transform(cuts, (s, i) -> {preceding_text} || s.put), '') || {trailing_text}",
        wide="encode(body, 'UTF-32')",
    )
    kinds = [detector.kind for detector in DETECTORS]
    count_fields = (
        f"'n_{kind}', bigint(size(filter(found, s -> s.kind = '{kind}')))"
        for kind in kinds
    )
    base_spans = f"filter(found, s -> s.kind IN ({strings_sql(*kinds)}))"
    return let_sql(
        f"""named_struct(
            {", ".join(count_fields)},
            'base_sha256', sha2({_format_spans_sql(base_spans)}, 256),
            'spans', {_format_spans_sql("concat(found, revealing)")},
            'n_terms', bigint(size(revealing)),
            'sanitised', if(size(cuts) = 0, text, {sanitised_text}))""",
        body="make_valid_utf8(nvl(text, ''))",
        found=transform_mentions_sql(
            detectors, span_sql("kind", "'[' || upper(kind) || ']'")
        ),
        by_start=f"sort_array(concat(found, {term_spans}))",
        reach=prefix_scan_sql("by_start.end", "greatest({}, {})"),
        cuts="filter(by_start, (s, i) -> s.end > nvl(get(reach, i - 1), 0))",
        revealing=f"filter(cuts, s -> s.kind = '{TERM_KIND}')",
    )


def sanitise(
    documents: DataFrame,
    policy: DisclosurePolicy = DisclosurePolicy(),
    disclosures: DataFrame | None = None,
) -> DataFrame:
    """Add the ``sanitised`` text and the detected ``spans``, formatted as kind:start:end.

    Mentions are replaced with their kind, such as ``[EMAIL]``. Disclosing terms are removed or
    generalised to a placeholder such as ``[EMAIL_RELATED]``. The terms are learnt from
    ``documents``, unless ``disclosures`` supplies them from a larger corpus. ``n_email``, ``n_ip``,
    ``n_card``, ``n_phone`` and ``n_terms`` count the spans, and ``base_sha256`` is a digest of the
    spans of the first four kinds. Offsets are in code points, and the end is exclusive.

    Text with no spans, including null or empty text, is returned unchanged. Mentions of different
    kinds may overlap: all are listed and fully masked. If a term discloses several entities
    equally, the alphabetically last kind is used. Processing a long text takes O(n log n).
    Duplicate rows are kept and each counts as a document, ``doc_id`` may be null, existing output
    columns are overwritten, and empty input gives empty output.
    """
    if disclosures is None:
        disclosures = find_disclosing_terms(documents, policy)
    substitutes_col = unused_column_prefix(documents)
    prepared = _with_substitutes(documents, disclosures, policy, substitutes_col)
    return with_struct_fields(
        prepared, expr(_sanitise_sql(policy.detectors, substitutes_col))
    ).drop(substitutes_col)


def personal_data_spans(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find the spans of personal data and disclosing terms in every document."""
    return sanitise(read_documents(spark, input_dir)).select(
        "doc_id",
        "n_email",
        "n_ip",
        "n_card",
        "n_phone",
        "base_sha256",
        "spans",
        "n_terms",
    )
