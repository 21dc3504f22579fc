"""Licence detection by fuzzy template matching, using the Dice coefficient of word bigrams."""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from itertools import chain, pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, struct

from wattmart.functions import strings_sql
from wattmart.llm.batches import map_list_batches
from wattmart.llm.columns import with_struct_fields
from wattmart.llm.licence_templates import FAMILIES, Template, default_templates
from wattmart.llm.tables import read_documents

Bigram = tuple[str, str]

_MATCHES_SCHEMA = (
    "array<struct<licence: string, family: string, dice: double, start: int, end: int>>"
)
_WORD_PATTERN = re.compile(r"[^\W_]+")

# Prevents floating-point error from pruning a passage that meets the threshold exactly.
_EPSILON = 1e-9


def _normalise(text: str) -> str:
    """Lowercase the text and normalise 'licence' to 'license', preserving character offsets."""
    return text.replace("İ", "i").lower().replace("licence", "license")


def word_bigrams(text: str) -> list[Bigram]:
    """Return pairs of adjacent words, ignoring case, punctuation and line breaks."""
    return list(pairwise(_WORD_PATTERN.findall(_normalise(text))))


class LicenceIndex:
    """Inverted index from word bigrams to licence templates.

    To reach a Dice coefficient of t against a template with n bigrams, a passage must have between
    n * t / (2 - t) and n * (2 - t) / t bigrams, and its overlap must reach the lower bound. A
    template is therefore pruned if its overlap with the whole document is below the lower bound,
    and passages are not extended beyond the upper bound.
    """

    def __init__(self, templates: Sequence[Template], threshold: float) -> None:
        if not 0 < threshold <= 1:
            raise ValueError("The threshold lies above 0 and at most at 1")
        self._templates = list(templates)
        self._threshold = threshold
        self._size_ratio = threshold / (2 - threshold) - _EPSILON
        self._bigrams = [
            frozenset(word_bigrams(template.text)) for template in templates
        ]
        self._holders = defaultdict(list)
        for template_idx, bigrams in enumerate(self._bigrams):
            for bigram in bigrams:
                self._holders[bigram].append(template_idx)

    def candidates(self, bigrams: list[Bigram]) -> list[int]:
        """Return the indices of templates that meet the minimum bigram overlap with a document."""
        indexed_bigrams = self._holders.keys() & bigrams
        overlap_counts = Counter(
            chain.from_iterable(map(self._holders.get, indexed_bigrams))
        )
        return [
            template_idx
            for template_idx, count in overlap_counts.items()
            if count >= self._size_ratio * len(self._bigrams[template_idx])
        ]

    def _passages(
        self, bigrams: list[Bigram], template_bigrams: frozenset[Bigram]
    ) -> Iterator[tuple]:
        """Yield the best passage starting at each run of shared bigrams, if it meets the threshold.

        Each result is (dice, first, last), with inclusive bigram indices.
        """
        max_unmatched = len(template_bigrams) / self._size_ratio - len(template_bigrams)
        in_template = [bigram in template_bigrams for bigram in bigrams]
        # Only a bigram's first occurrence in a passage matters. Iterating in reverse tracks these
        # positions incrementally, nearest last, so repetitive text adds no extra cost.
        next_positions = {}
        for first in reversed(range(len(bigrams))):
            next_positions.pop(bigrams[first], None)
            next_positions[bigrams[first]] = first
            if not in_template[first] or first and in_template[first - 1]:
                continue
            overlap, best = 0, (0.0, first, first)
            for size, last in enumerate(reversed(next_positions.values()), 1):
                overlap += in_template[last]
                if size - overlap > max_unmatched:
                    break
                best = max(
                    best, (2 * overlap / (size + len(template_bigrams)), first, last)
                )
            if best[0] >= self._threshold:
                yield best

    def scan(self, text: str) -> list[tuple]:
        """Return (licence, family, dice, start, end) for each match, ordered by start offset."""
        bigrams = word_bigrams(text)
        ranked_passages = sorted(
            # Weight by template size so a near match on a full header outranks an exact match on
            # the notice in its first line.
            (
                -(dice - self._threshold + _EPSILON) * len(self._bigrams[template_idx]),
                template_idx,
                dice,
                *span,
            )
            for template_idx in self.candidates(bigrams)
            for dice, *span in self._passages(bigrams, self._bigrams[template_idx])
        )
        if not ranked_passages:
            return []
        text = _normalise(text)
        word_spans = [word.span() for word in _WORD_PATTERN.finditer(text)]
        matches, matched_positions = [], set()
        for _, template_idx, dice, first, last in ranked_passages:
            licence, family, _, required_patterns = self._templates[template_idx]
            positions, start, end = (
                range(first, last + 1),
                word_spans[first][0],
                word_spans[last + 1][1],
            )
            if matched_positions.isdisjoint(positions) and all(
                re.search(pattern, text[start:end]) for pattern in required_patterns
            ):
                matched_positions.update(positions)
                matches.append((licence, family, dice, start, end))
        return sorted(matches, key=lambda match: match[3])


def scan_licences(
    documents: DataFrame,
    templates: Sequence[Template] | None = None,
    threshold: float = 0.85,
) -> DataFrame:
    """Add ``matches``, the passages anywhere in the text that meet the Dice ``threshold``.

    Each match holds the licence, its family, the Dice coefficient, and start and exclusive end
    offsets in code points. Overlaps are resolved by the largest margin over the threshold,
    weighted by the template's bigram count, and then by template order. The ``licence``,
    ``family`` and ``dice`` columns describe the document's governing match: the most restrictive
    licence grant, or a reservation of rights if there is no grant.

    If nothing matches, as with null or empty text, those columns are null and ``matches`` is
    empty. Text is never truncated, duplicate rows are preserved, existing output columns are
    overwritten, and empty input produces empty output.
    """
    index = LicenceIndex(
        default_templates() if templates is None else templates, threshold
    )

    def scan_batch(texts: list[bytes]) -> list[list[tuple]]:
        return [index.scan(text.decode(errors="replace")) for text in texts]

    scanned_df = with_struct_fields(
        documents,
        struct(map_list_batches(lambda: scan_batch, _MATCHES_SCHEMA).alias("matches")),
    )
    governing_match_sql = f"""array_max(transform(matches, found -> named_struct(
        'strictness', array_position(array({strings_sql(*FAMILIES[:-1])}), found.family),
        'dice', found.dice, 'licence', found.licence, 'family', found.family)))"""
    return with_struct_fields(
        scanned_df, expr(governing_match_sql).dropFields("strictness")
    )


def document_licences(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the licence matches and the governing licence for each document."""
    scanned_df = scan_licences(read_documents(spark, input_dir))
    return scanned_df.select("doc_id", "licence", "family", "dice", "matches")
