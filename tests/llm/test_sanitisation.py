"""Tests for redacting PII and terms that disclose it. All names, addresses and numbers are synthetic."""

from __future__ import annotations

import math
import re
from hashlib import sha256
from random import Random

import pytest

from tests.llm.corpus import EDGE_CASE_TEXTS, collect_by_doc_id, documents
from tests.support import collect_sorted_tuples
from wattmart.llm import sanitisation
from wattmart.llm.sanitisation import (
    DisclosurePolicy,
    personal_data_spans,
    sanitise,
    find_disclosing_terms,
)
from wattmart.llm.tables import read_documents
from wattmart.operators import placement

BASE_COLUMNS = ("n_email", "n_ip", "n_card", "n_phone", "base_sha256")


def digits(value: str) -> list[int]:
    return [int(character) for character in value if character.isdigit()]


def is_card(value: str) -> bool:
    luhn_sum = sum(
        sum(divmod(d * (1 + i % 2), 10)) for i, d in enumerate(digits(value)[::-1])
    )
    return 16 <= len(digits(value)) <= 19 and luhn_sum % 10 == 0


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda value: 8 <= len(digits(value)) <= 15),
}


def found_plainly(text: str | None) -> tuple:
    spans = [
        [
            f"{kind}:{m.start()}:{m.end()}"
            for m in re.finditer(pattern, text or "")
            if is_valid(m[0])
        ]
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
    ]
    return *map(len, spans), sha256(",".join(sum(spans, [])).encode()).hexdigest()


def make_clinic_corpus() -> list[str]:
    """Build a corpus where 'Zorvath' always and 'Quillby' mostly co-occur with one email; 'write' is in every text."""
    return [
        *(
            f"note{k} write to Zorvath of Quillby at zv@example.org soon{k}"
            for k in range(9)
        ),
        "write about quillby",
        *["write once Hapax solo@example.org"] * 5,
        *(f"write plain{k}" for k in range(185)),
    ]


def test_base_spans_match_reference_regexes(spark, sample_dir):
    rng = Random(5)
    fragments = [
        "a@b.c",
        "+1 (555) 010-0199",
        "4111 1111 1111 1111",
        "10.0.0.255",
        "256",
        "007",
    ]
    fragments += [*"@.-+ \n", "é😀", "x_%"]
    texts = [
        *EDGE_CASE_TEXTS[:7],
        "a@b.co_c@d.org 1.2.3.4.5.6.7.8 999.1.1.1.1 0000000000001.2.3.4 99999999999.1.1.1",
        "4111111111111111 7 | 4111-1111-1111-1112 | +1234567 +12345678 +1234567890123456",
        *("".join(rng.choices(fragments, k=25)) for _ in range(300)),
    ]
    assert collect_by_doc_id(sanitise(documents(spark, texts)), *BASE_COLUMNS) == [
        *map(found_plainly, texts)
    ]
    texts = collect_by_doc_id(read_documents(spark, sample_dir), "text")
    assert collect_by_doc_id(personal_data_spans(spark, sample_dir), *BASE_COLUMNS) == [
        *map(found_plainly, texts)
    ]


def test_masks_overlapping_and_high_volume_mentions(spark):
    cases = {
        "😀 a@10.0.0.1, +1 10.20.30.40 9!": "😀 [EMAIL], [PHONE]!",
        "+49 30 1234567x@example.org.": "[PHONE][EMAIL].",
        "4111 1111 1111 1111": "[CARD]",
        "1" * 200_000 + "@": "1" * 200_000 + "@",
        "a@b" + ".c" * 50_000: "[EMAIL]",
        "é 10.0.0.1 " * 20_000: "é [IP] " * 20_000,
        None: None,
    }
    assert collect_by_doc_id(sanitise(documents(spark, cases)), "sanitised") == list(
        cases.values()
    )


def test_disclosure_is_pmi_normalised_by_entity_information_content(spark):
    policy = DisclosurePolicy(generalise_from=-1)
    terms_df = find_disclosing_terms(documents(spark, make_clinic_corpus()), policy)
    names_df = spark.sql(
        "VALUES 'zorvath', 'quillby', 'write', 'hapax', 'note1' AS names(name)"
    )
    joined_df = names_df.selectExpr("name", "xxhash64(name) AS term").join(
        terms_df, "term"
    )
    quillby_score = math.log((9 / 200) / (9 / 200 * 10 / 200)) / -math.log(9 / 200)
    assert collect_sorted_tuples(joined_df, "name", "disclosure", "kind") == [
        ("quillby", pytest.approx(quillby_score), "email"),
        ("write", pytest.approx(0), "email"),
        ("zorvath", 1.0, "email"),
    ]


@pytest.mark.parametrize("broadcast_rows", [0, 1000])
def test_generalises_or_removes_disclosing_terms(spark, monkeypatch, broadcast_rows):
    for module in (placement, sanitisation):
        monkeypatch.setattr(module, "MAX_BROADCAST_ROWS", broadcast_rows)
    texts = make_clinic_corpus()
    actual = collect_by_doc_id(sanitise(documents(spark, texts)), "sanitised", "spans")
    assert actual[0] == (
        "note0 write    [EMAIL_RELATED]  [EMAIL] soon0",
        "email:37:51,term:12:14,term:15:22,term:23:25,term:26:33,term:34:36",
    )
    assert actual[9] == ("write about [EMAIL_RELATED]", "term:12:19")
    assert actual[10] == ("write once Hapax [EMAIL]", "email:17:33")
    assert actual[15:] == [(text, "") for text in texts[15:]]


def test_word_substring_does_not_count_as_term_cooccurrence(spark):
    texts = [
        *(f"4111111111111111 {day} room101" for day in "abcd"),
        "a room",
        *map(str, range(9)),
    ]
    assert (
        collect_by_doc_id(sanitise(documents(spark, texts)), "sanitised")[4] == "a room"
    )


def test_detects_disclosing_names_across_expiry_date_and_email_list(spark):
    # The card number, cardholder and email addresses are synthetic.
    texts = [
        *(f"order{k} 4111 1111 1111 1111 exp 12/27 holder Zorvath" for k in "abc"),
        *(f"Quillby {k}@example.org, desk@example.net" for k in "abc"),
    ]
    actual = collect_by_doc_id(sanitise(documents(spark, texts)), "sanitised")
    assert [text.split() for text in actual] == [
        *([f"order{k}", "[CARD]", "/"] for k in "abc"),
        *[["[EMAIL],", "[EMAIL]"]] * 3,
    ]


def test_context_windows_contain_nearest_whole_terms(spark):
    # Synthetic PII concatenated with words and non-PII numbers.
    rng = Random(7)
    fragments = [
        "a@b.c",
        "+1 (555) 010-0199",
        "4111 1111 1111 1111",
        "10.0.0.255",
        "12/27",
    ]
    fragments += ["999.1.1.1", "Tel", "İz", "é😀", "𝐀", *" ,\n", " x ", " y "]
    texts = ["a@b.c", *("".join(rng.choices(fragments, k=30)) for _ in range(200))]
    expected = []
    for text in texts:
        terms = list(re.finditer(r"[^\W_]+", text))
        for kind, (pattern, is_valid) in REFERENCE_RULES.items():
            for match in (m for m in re.finditer(pattern, text) if is_valid(m[0])):
                before = [
                    term[0].lower() for term in terms if term.end() <= match.start()
                ]
                after = [
                    term[0].lower() for term in terms if term.start() >= match.end()
                ]
                expected.append((kind, before[::-1][:8] + after[:8]))
    vocabulary_df = documents(
        spark, {term for _, window in expected for term in window}
    )
    terms_by_hash = dict(vocabulary_df.selectExpr("xxhash64(text)", "text").collect())
    bodies_df = sanitisation._select_bodies(documents(spark, texts))
    mentions = sanitisation._extract_mentions(bodies_df, DisclosurePolicy()).collect()
    windows = [
        (row.kind, [terms_by_hash[term_hash] for term_hash in row.near])
        for row in mentions
    ]
    assert sorted(windows) == sorted(expected)


def test_protects_named_entities_using_terms_from_another_corpus(spark):
    policy = DisclosurePolicy(protected=("Lunar Fever (B)",))
    texts = [
        *(f"case{k} lunar fever (b) moonazol" for k in range(4)),
        *map(str, range(50)),
    ]
    terms_df = find_disclosing_terms(documents(spark, texts), policy)
    result_df = sanitise(
        documents(spark, ["Takes Moonazol for LUNAR FEVER (B)."]), policy, terms_df
    )
    assert collect_by_doc_id(result_df, "sanitised", "spans", "n_terms") == [
        ("Takes  for [ENTITY].", "entity:19:34,term:6:14", 1)
    ]
