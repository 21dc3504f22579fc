"""Contract tests for operators that add columns: rows are preserved and only output columns change."""

from __future__ import annotations

from functools import cache

import pytest

from tests.llm.corpus import (
    make_edge_case_documents,
    generate_prose,
    with_conflicting_columns,
)
from tests.support import get_physical_plan, collect_sorted_tuples
from wattmart.llm.byte_bpe import (
    RANKS_FILE,
    Vocabulary,
    decode_tokens,
    encode_texts,
    parse_ranks,
)
from wattmart.llm.compression_bands import judge_quality
from wattmart.llm.language import identify_languages
from wattmart.llm.licences import scan_licences
from wattmart.llm.paragraph_sketch import with_difference, with_sketch
from wattmart.llm.sanitisation import sanitise
from wattmart.llm.tokens import read_tokenizer_file


@cache
def vocabulary() -> Vocabulary:
    return Vocabulary(parse_ranks(read_tokenizer_file(RANKS_FILE)))


DICTIONARIES = {lang: generate_prose(0, 3000, lang).encode() for lang in ("aa", "bb")}

OPERATORS = {
    "quality": judge_quality,
    "language": lambda df: identify_languages(df, DICTIONARIES),
    "tokens": lambda df: decode_tokens(encode_texts(df, vocabulary()), vocabulary()),
    "licences": scan_licences,
    "sanitisation": sanitise,
    "fingerprints": lambda df: with_difference(with_sketch(df), "sketch", "sketch"),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_preserves_input_and_overwrites_conflicting_output_columns(spark, name):
    input_df = make_edge_case_documents(spark)
    baseline_df = OPERATORS[name](input_df)
    added_columns = [
        column for column in baseline_df.columns if column not in input_df.columns
    ]
    conflicting_df = with_conflicting_columns(input_df, *added_columns)
    result_df = OPERATORS[name](conflicting_df)

    assert sorted(result_df.columns) == sorted(conflicting_df.columns)
    passthrough_columns = [
        f"`{column}`"
        for column in conflicting_df.columns
        if column not in added_columns
    ]
    assert collect_sorted_tuples(
        result_df, *passthrough_columns
    ) == collect_sorted_tuples(conflicting_df, *passthrough_columns)
    assert sorted(map(repr, result_df.select(baseline_df.columns).collect())) == sorted(
        map(repr, baseline_df.collect())
    )


@pytest.mark.parametrize("name", OPERATORS)
def test_empty_input_returns_empty_result(spark, name):
    assert OPERATORS[name](make_edge_case_documents(spark).limit(0)).collect() == []


@pytest.mark.parametrize(
    "name", ["quality", "language", "tokens", "licences", "fingerprints"]
)
def test_per_document_operators_do_not_shuffle(spark, name):
    assert "Exchange" not in get_physical_plan(
        OPERATORS[name](make_edge_case_documents(spark))
    )


@pytest.mark.parametrize("name", ["sanitisation", "fingerprints"])
def test_sql_operators_do_not_use_python_udfs(spark, name):
    plan = get_physical_plan(OPERATORS[name](make_edge_case_documents(spark)))
    assert "Python" not in plan and "Arrow" not in plan
