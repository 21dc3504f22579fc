"""Tests for licence detection. The projects and authors in these texts are fictional."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    generate_prose,
)
from wattmart.llm.licence_templates import Template, default_templates
from wattmart.llm.licences import (
    LicenceIndex,
    document_licences,
    scan_licences,
    word_bigrams,
)
from wattmart.llm.tables import read_documents

TEMPLATES = default_templates()
INDEX = LicenceIndex(TEMPLATES, 0.85)


def get_longest_template_text(licence: str) -> str:
    return max(
        (template.text for template in TEMPLATES if template.licence == licence),
        key=len,
    )


def test_each_template_embedded_in_prose_matches_only_its_own_licence():
    for template in TEMPLATES:
        matches = INDEX.scan(
            f"{generate_prose(1, 30)} {template.text} {generate_prose(2, 30)}"
        )
        assert [match[:3] for match in matches] == [
            (template.licence, template.family, 1.0)
        ]


@settings(database=None, deadline=None, max_examples=400)
@given(
    st.lists(st.sampled_from("abcd"), max_size=14),
    st.lists(st.sampled_from("abcd"), min_size=2, max_size=9),
    st.sampled_from([0.5, 0.7, 0.85, 1.0]),
)
def test_size_pruning_matches_brute_force_search(words, template_words, threshold):
    template_bigrams = set(word_bigrams(" ".join(template_words)))
    bigrams = word_bigrams(" ".join(words))
    spans = (
        set(bigrams[a:b]) for a in range(len(bigrams)) for b in range(a + 1, len(words))
    )
    best_dice = max(
        (
            2 * len(span & template_bigrams) / (len(span) + len(template_bigrams))
            for span in spans
        ),
        default=0,
    )
    index = LicenceIndex(
        [Template("X", "permissive", " ".join(template_words))], threshold
    )
    actual = max((match[2] for match in index.scan(" ".join(words))), default=None)
    assert actual == (best_dice if best_dice >= threshold else None)


def test_short_notice_is_compared_only_with_short_templates():
    candidates = INDEX.candidates(
        word_bigrams("Licensed under the Apache License, Version 2.0")
    )
    assert {TEMPLATES[i].licence for i in candidates} == {"Apache-2.0"}
    assert all(len(TEMPLATES[i].text) < 60 for i in candidates)


def test_detects_reworded_and_commented_licences_with_offsets(spark):
    reworded = get_longest_template_text("MIT").replace(
        "AUTHORS OR COPYRIGHT HOLDERS", "EXAMPLE TEAM"
    )
    header = (
        get_longest_template_text("Apache-2.0")
        .replace("http:", "https:")
        .replace("\n", "\n * ")
    )
    notice = "😀 İ. RELEASED\nunder the M I T—no: released under the MIT licence!"
    texts = [reworded.upper(), header, notice]
    actual = collect_by_doc_id(scan_licences(documents(spark, texts)), "matches")
    assert [[m.licence for m in matches] for matches in actual] == [
        ["MIT"],
        ["Apache-2.0"],
        ["MIT"],
    ]
    assert 0.9 < actual[0][0].dice < 1 and 0.9 < actual[1][0].dice < 1
    assert (
        texts[2][actual[2][0].start : actual[2][0].end]
        == "released under the MIT licence"
    )


def test_detects_licence_names_in_clauses_and_fields():
    cases = {
        "licensed under the terms of the MIT license": "MIT",
        "You may use it under the terms of the Apache License 2.0.": "Apache-2.0",
        "under the terms of the GNU General Public License version 2": "GPL-2.0",
        "under the terms of the GNU Lesser General Public Licence": "LGPL",
        "shared under the terms of the CC BY-NC-ND 4.0 license": "CC-BY-NC-ND-4.0",
        "under the terms of the Creative Commons Attribution 4.0 License": "CC-BY-4.0",
        "License: CC BY-NC 4.0": "CC-BY-NC-4.0",
        "**Licence**: GPL-3.0": "GPL-3.0",
        '"license": "MIT"': "MIT",
    }
    for notice, licence in cases.items():
        matches = INDEX.scan(
            f"{generate_prose(1, 30)} {notice} {generate_prose(2, 30)}"
        )
        assert [match[0] for match in matches] == [licence], notice


def test_ignores_clauses_and_fields_without_known_licence_name():
    texts = [
        "licensed under the terms of the agreement",
        "under the terms of the MIT scholarship",
        "under the terms of the Example Public License 2.0",
        "under the terms of CC BY-NC 2.0",
        "They lost their license. MIT was not told.",
        "License: see below",
    ]
    assert [INDEX.scan(text) for text in texts] == [[]] * len(texts)


def test_most_restrictive_licence_grant_takes_precedence(spark):
    texts = [
        "All rights reserved." + get_longest_template_text("BSD-3-Clause"),
        "Code: released under the MIT License. Text: licensed under CC BY-NC-SA 4.0.",
        "© Example Press. All Rights Reserved",
        "They were licensed under the old rules, and some rights are reserved.",
        *EDGE_CASE_TEXTS,
    ]
    assert collect_by_doc_id(
        scan_licences(documents(spark, texts)), "licence", "family"
    ) == [
        ("BSD-3-Clause", "permissive"),
        ("CC-BY-NC-SA-4.0", "restricted"),
        ("All-Rights-Reserved", "proprietary"),
        *[(None, None)] * (1 + len(EDGE_CASE_TEXTS)),
    ]


def test_detects_every_occurrence_of_repeated_notice():
    matches = INDEX.scan("Released under the MIT License.\n" * 5000)
    assert [match[:3] for match in matches] == [("MIT", "permissive", 1.0)] * 5000


def test_detects_sample_licence_notices_without_false_positives(spark, sample_dir):
    texts = collect_by_doc_id(read_documents(spark, sample_dir), "text")
    actual = collect_by_doc_id(document_licences(spark, sample_dir), "matches")
    for text, matches in zip(texts, actual, strict=True):
        assert ("under the MIT License" in text) <= any(
            m.licence == "MIT" for m in matches
        )
        assert bool(matches) <= ("icense" in text or "rights reserved" in text)
    assert any(actual)
