"""Tests for language identification."""

from __future__ import annotations

from zlib import crc32

import pytest

from tests.llm.corpus import (
    SYLLABLES,
    collect_by_doc_id,
    documents,
    make_edge_case_documents,
    generate_prose,
)
from tests.support import create_df
from wattmart.llm.language import (
    MAX_LANGUAGES,
    document_languages,
    identify_languages,
    train_dictionaries,
)
from wattmart.llm.tables import CORPUS_SCHEMAS, read_documents

LABELLED_SCHEMA = "text string, lang string"


@pytest.fixture(scope="module")
def dictionaries(spark):
    rows = [
        (generate_prose(seed, 150, lang), lang)
        for lang in SYLLABLES
        for seed in range(40)
    ]
    return train_dictionaries(create_df(spark, LABELLED_SCHEMA, rows))


def test_held_out_documents_are_classified_accurately(spark, sample_dir):
    joined_df = document_languages(spark, sample_dir).join(
        read_documents(spark, sample_dir), "doc_id"
    )
    predictions = joined_df.drop("text").toPandas()
    assert list(predictions.held_out) == [
        crc32(str(i).encode()) % 3 == 1 for i in predictions.doc_id
    ]
    assert predictions.score.between(0, 1).all()
    held_out = predictions[predictions.held_out]
    assert (held_out.lang == held_out.lang_pred).mean() > 0.95
    assert held_out.rejected.mean() < 0.06


def test_held_out_labels_are_excluded_from_training(spark, tmp_path):
    rows = [
        (
            doc_id,
            generate_prose(doc_id, 80),
            "zz" if crc32(str(doc_id).encode()) % 3 == 1 else "aa",
            "",
            0,
        )
        for doc_id in range(20)
    ]
    create_df(spark, CORPUS_SCHEMAS["documents"], rows).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    assert set(
        collect_by_doc_id(
            document_languages(spark, str(tmp_path)), "lang_pred", "score"
        )
    ) == {("aa", 1)}


def test_prediction_uses_full_text_and_rejects_low_margins(spark, dictionaries):
    texts = [
        generate_prose("short", 12, "bb"),
        generate_prose("long", 40_000, "cc"),
        generate_prose("start", 600, "bb") + generate_prose("rest", 6000, "aa"),
        "Это совсем другой язык, которого нет в словарях.",
        None,
        "",
        "12 + 3 = 15 😀",
    ]
    identified_df = identify_languages(documents(spark, texts), dictionaries)
    actual = collect_by_doc_id(identified_df, "lang_pred", "rejected")
    assert actual[:3] == [("bb", False), ("cc", False), ("aa", False)]
    assert actual[3][1]
    assert actual[4:] == [("und", True)] * 3


def test_ties_break_alphabetically_and_no_dictionaries_returns_undetermined(spark):
    docs = documents(spark, [generate_prose(1, 50)])
    shared_dictionary = generate_prose(2, 500).encode()
    columns = "lang_pred", "score", "rejected"
    assert collect_by_doc_id(
        identify_languages(docs, {"y": shared_dictionary, "x": shared_dictionary}),
        *columns,
    ) == [("x", 0, True)]
    assert collect_by_doc_id(identify_languages(docs, {}), *columns) == [
        ("und", 0, True)
    ]


def test_dictionaries_are_bounded_and_independent_of_row_order_and_duplicates(spark):
    rows = [(generate_prose(seed, 300), "aa") for seed in range(50)]
    trained = [
        train_dictionaries(
            create_df(spark, LABELLED_SCHEMA, input_rows).repartition(n_partitions),
            5,
            100,
        )
        for input_rows, n_partitions in ((rows, 1), (rows[::-1] * 9, 7))
    ]
    assert trained[0] == trained[1]
    assert len(trained[0]["aa"]) == 5 * 100 + 4


def test_training_handles_edge_case_labels(spark):
    assert train_dictionaries(make_edge_case_documents(spark)).keys() == {"aa", "bb"}
    assert train_dictionaries(make_edge_case_documents(spark).limit(0)) == {}
    minimal_dictionaries = train_dictionaries(
        create_df(spark, LABELLED_SCHEMA, [("a", "it's"), ("1", "digits")])
    )
    assert collect_by_doc_id(
        identify_languages(documents(spark, ["b"]), minimal_dictionaries), "lang_pred"
    ) == ["it's"]
    with pytest.raises(ValueError, match="more than"):
        train_dictionaries(
            spark.range(MAX_LANGUAGES + 1).selectExpr("'a' text", "string(id) lang")
        )
