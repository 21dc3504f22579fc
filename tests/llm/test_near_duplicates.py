"""Tests for the Chosen Path similarity join against a brute-force all-pairs comparison."""

from __future__ import annotations

from collections import Counter
from itertools import combinations
from random import Random

import numpy as np
import pytest

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    make_edge_case_documents,
    generate_prose,
    with_conflicting_columns,
)
from tests.support import create_df, collect_sorted_tuples
from wattmart.llm import chosen_path, near_duplicates, shingles
from wattmart.llm.chosen_path import JoinSettings, build_candidate_buckets
from wattmart.llm.near_duplicates import (
    drop_near_duplicates,
    near_duplicate_classes,
    compute_similarity_classes,
)
from wattmart.llm.tables import WorkingTables, read_documents


def brute_force_similarity_classes(
    rows: list[tuple], threshold: float = 0.8, width: int = 5
) -> Counter:
    """Return the expected rows of ``compute_similarity_classes`` by comparing all pairs."""
    tokenized = [(text or "").encode().split() for _, text, *_ in rows]
    shingle_sets = [
        {tuple(words[i : i + width]) for i in range(max(len(words) - width + 1, 1))}
        for words in tokenized
    ]
    link_counts = Counter()
    classes = [{idx} for idx in range(len(rows))]
    for left, right in combinations(range(len(rows)), 2):
        min_size, max_size = sorted((len(shingle_sets[left]), len(shingle_sets[right])))
        overlap = (
            len(shingle_sets[left] & shingle_sets[right])
            if min_size >= max_size * threshold - 1
            else 0
        )
        if overlap / (min_size + max_size - overlap) >= threshold:
            link_counts.update((left, right))
            merged = classes[left] | classes[right]
            for idx in merged:
                classes[idx] = merged
    doc_ids = [row[0] for row in rows]
    return Counter(
        (
            doc_ids[idx],
            min({doc_ids[k] for k in members} - {None}, default=None),
            link_counts[idx],
            len(members),
        )
        for idx, members in enumerate(classes)
    )


def apply_random_edits(text: str, seed: int, num_edits: int) -> str:
    words, rng = text.split(), Random(seed)
    for position in rng.sample(range(len(words)), num_edits):
        words[position] = f"edit{seed}"
    return " ".join(words)


def collect_buckets(
    spark, shingle_sets: list[np.ndarray], settings: JoinSettings
) -> list:
    rows = [
        (set_no, shingles.compute_minhash_signature(s).tobytes())
        for set_no, s in enumerate(shingle_sets)
    ]
    with WorkingTables(spark) as working_tables:
        signatures_df = create_df(spark, "set_no bigint, signature binary", rows)
        return build_candidate_buckets(
            signatures_df, settings, working_tables
        ).collect()


def test_sample_classes_match_brute_force(spark, sample_dir):
    actual = Counter(collect_sorted_tuples(near_duplicate_classes(spark, sample_dir)))
    assert actual == brute_force_similarity_classes(
        read_documents(spark, sample_dir).collect()
    )


def test_small_blocks_handle_large_clusters_shared_passages_and_chains(spark):
    base = generate_prose("base", 200)
    passage = generate_prose("passage", 120)
    numbers = list(map(str, range(400)))
    texts = [
        *(apply_random_edits(base, seed, 1 + seed % 4) for seed in range(120)),
        *[base] * 100,
        *(f"{passage} {generate_prose(seed, 60)}" for seed in range(80)),
        *(" ".join(numbers[start : start + 94]) for start in range(0, 120, 10)),
        " ".join(numbers[121:215]),
    ]
    settings = JoinSettings(
        recall=0.9999, small_bucket=16, sketch_block=40, text_block=25
    )
    actual = Counter(
        collect_sorted_tuples(
            compute_similarity_classes(documents(spark, texts), settings)
        )
    )
    assert actual == brute_force_similarity_classes(list(enumerate(texts)))
    # Adjacent texts in the chain have Jaccard similarity 80/100; the last text only reaches 79/101.
    assert actual[305, 300, 2, 12] == actual[312, 312, 0, 1] == 1


def test_large_near_duplicate_cluster_skips_pairwise_comparison(spark, monkeypatch):
    base = generate_prose("base", 200)
    row_counts = []
    original_per_group = near_duplicates.per_group

    def spy_per_group(df, *args, **kwargs):
        row_counts.append(df.count())
        return original_per_group(df, *args, **kwargs)

    monkeypatch.setattr(near_duplicates, "per_group", spy_per_group)
    cluster_texts = [
        apply_random_edits(base, seed, 1 + seed % 2) for seed in range(300)
    ]
    texts = [
        *cluster_texts,
        *cluster_texts[:5],
        *(apply_random_edits(base, seed, 3) for seed in range(300, 304)),
    ]
    settings = JoinSettings(
        recall=0.9999, small_bucket=64, sketch_block=40, text_block=10
    )
    actual = Counter(
        collect_sorted_tuples(
            compute_similarity_classes(documents(spark, texts), settings)
        )
    )
    assert actual == brute_force_similarity_classes(list(enumerate(texts)))
    # Cluster texts are compared with the block of four outliers, and each outlier with at most all 31 blocks.
    assert row_counts[-1] <= 300 + 4 * 31


@pytest.mark.parametrize("threshold", [0.5, 0.8, 1])
def test_sets_near_same_centre_meet_pairwise_threshold(threshold):
    centre, shingle_sets = np.arange(100), []
    for num_removed in range(30):
        for num_added in range(0, 60, 3):
            shingle_sets.append(np.r_[centre[num_removed:], 100 + np.arange(num_added)])
            shingle_sets.append(
                np.r_[centre[: 100 - num_removed], 200 + np.arange(num_added)]
            )
    near_centre = [
        s for s in shingle_sets if shingles.is_near_centre(s, centre, threshold)
    ]
    min_similarity = shingles.compute_jaccard_similarities(
        near_centre, slice(None), slice(None)
    ).min()
    assert threshold <= min_similarity < threshold + 0.01


def test_cluster_centres_match_unedited_texts():
    base_texts = [generate_prose("larger", 200), generate_prose("smaller", 200)]
    texts = [
        generate_prose("alone", 200),
        *(apply_random_edits(base_texts[seed > 6], seed, 1) for seed in range(12)),
    ]
    shingle_sets = [
        shingles.shingle_set(text.encode(), 5) for text in [*base_texts, *texts]
    ]
    assert list(
        map(list, shingles.find_cluster_centres(shingle_sets[2:], 0.8))
    ) == list(map(list, shingle_sets[:2]))


def test_custom_threshold_and_shingle_width(spark):
    texts = [
        apply_random_edits(generate_prose(seed % 5, 60), seed, seed % 14)
        for seed in range(40)
    ]
    settings = JoinSettings(threshold=0.5, shingle_words=2)
    actual = Counter(
        collect_sorted_tuples(
            compute_similarity_classes(documents(spark, texts), settings)
        )
    )
    assert actual == brute_force_similarity_classes(list(enumerate(texts)), 0.5, 2)


def test_pairs_at_threshold_meet_target_recall(spark):
    pools = np.random.default_rng(1).integers(0, 2**64, (1500, 100), np.uint64)
    shingle_sets = [subset for pool in pools for subset in (pool[:90], pool[10:])]
    member_counts = Counter(
        (r.path, r.set_no // 2)
        for r in collect_buckets(spark, shingle_sets, JoinSettings())
    )
    assert set(member_counts.values()) == {2}
    assert len({pair for _, pair in member_counts}) >= 0.995 * 1500


def test_adds_runs_when_split_depth_exceeds_estimate(spark, monkeypatch):
    rng = np.random.default_rng(2)
    shared_shingles = rng.integers(0, 2**64, 60, np.uint64)
    shingle_sets = [
        np.append(shared_shingles, rng.integers(0, 2**64, 40, np.uint64))
        for _ in range(200)
    ]
    settings = JoinSettings(small_bucket=12)
    run_ranges = []
    original_levels = chosen_path._levels
    monkeypatch.setattr(chosen_path, "_USUAL_DEPTH", 1)
    monkeypatch.setattr(
        chosen_path,
        "_levels",
        lambda *args: run_ranges.append(args[1]) or original_levels(*args),
    )
    collect_buckets(spark, shingle_sets, settings)
    assert run_ranges[0] == range(settings.runs_needed(1))
    assert run_ranges[1].start == run_ranges[0].stop and run_ranges[
        -1
    ].stop >= settings.runs_needed(3)


def test_edge_case_rows_deduplicate_to_one_per_class(spark):
    conflicting_df = with_conflicting_columns(
        make_edge_case_documents(spark), "class_id", "set_no", "signature", "n_links"
    )
    assert Counter(
        collect_sorted_tuples(compute_similarity_classes(conflicting_df))
    ) == brute_force_similarity_classes(EDGE_CASE_ROWS)
    deduplicated_df = drop_near_duplicates(conflicting_df)
    assert deduplicated_df.columns == conflicting_df.columns
    assert [row[0] for row in collect_sorted_tuples(deduplicated_df, "doc_id")] == [
        None,
        0,
        *range(3, 10),
        50,
        50,
        60,
    ]


def test_empty_input_returns_no_classes(spark):
    assert (
        compute_similarity_classes(make_edge_case_documents(spark).limit(0)).collect()
        == []
    )


def test_rejects_invalid_settings():
    with pytest.raises(ValueError, match="recall"):
        JoinSettings(recall=1)
    assert JoinSettings(threshold=1).runs_needed(depth=30) == 1
