"""Near-duplicate detection by a Jaccard self-join on word shingles and connected components.

Identical texts are first deduplicated into one shingle set. The chosen-path recursion assigns the
sets to buckets, where sketches are compared pairwise. Candidates are then verified exactly on
their texts. Both comparisons run on tiles (pairs of bounded-size blocks) and return one row per
set rather than per pair, so a near-duplicate group of any size is spread over many tasks and its
pairs are only counted. Both skip pairs within a clique, whose members are known to be linked.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    collect_set,
    concat,
    count,
    count_if,
    explode,
    expr,
    flatten,
    isnull,
    monotonically_increasing_id,
    sha2,
    struct,
    substring,
    unhex,
)

from wattmart.llm import shingles
from wattmart.llm.batches import per_group, map_list_batches
from wattmart.llm.chosen_path import JoinSettings, build_candidate_buckets
from wattmart.llm.cliques import find_cliques
from wattmart.llm.columns import unused_column_prefix, text_or_empty, with_struct_fields
from wattmart.llm.components import find_connected_components
from wattmart.llm.tables import (
    WorkingTables,
    materialise_lookup,
    read_documents,
    materialise,
)
from wattmart.operators.placement import broadcast_if_small


def _digest(*parts: Column) -> Column:
    return unhex(substring(sha2(concat(*parts), 256), 1, 32))


def _row_key() -> Column:
    """Build a row key from the id and text, since ids may be null or duplicated."""
    return _digest(expr("nvl(string(doc_id), '') || ':'"), text_or_empty())


def _compute_signatures(documents: DataFrame, width: int) -> DataFrame:
    """Compute each document's keys, size, MinHash signature and sketch, and drop its text."""

    def compute_batch_signatures(texts: list[bytes]) -> Iterator[tuple]:
        for text in texts:
            signature = shingles.compute_minhash_signature(
                shingles.shingle_hashes(text, width)
            )
            yield len(text), signature.tobytes(), shingles.compute_bit_sketch(signature)

    fields = map_list_batches(
        lambda: compute_batch_signatures,
        "n_bytes bigint, signature binary, sketch binary",
    )
    keyed = documents.select(
        "doc_id",
        "text",
        _row_key().alias("row_key"),
        _digest(text_or_empty()).alias("text_key"),
    )
    return with_struct_fields(keyed, fields).drop("text")


def _deduplicate_sets(signatures: DataFrame) -> DataFrame:
    """Return the first row for each distinct text, with a ``set_no`` and a ``copies`` count."""
    first_row = F.min(
        struct(
            isnull("doc_id").alias("unnamed"),
            "doc_id",
            *signatures.drop("doc_id").columns,
        )
    )
    return (
        signatures.groupBy("text_key")
        .agg(count("*").alias("copies"), first_row.alias("first"))
        .select(monotonically_increasing_id().alias("set_no"), "copies", "first.*")
        .drop("unnamed")
    )


def _with_texts(documents: DataFrame, sets: DataFrame) -> DataFrame:
    """Add ``text`` to a materialised table of sets by joining on ``row_key``."""
    keyed = with_struct_fields(
        documents.select("doc_id", "text"), struct(_row_key().alias("row_key"))
    )
    # Deduplicate rows before the shuffle. Grouping by the text avoids a sort.
    return (
        keyed.join(
            broadcast_if_small(sets.select("row_key"), sets.count()), "row_key", "semi"
        )
        .select("row_key", text_or_empty().cast("binary").alias("text"))
        .distinct()
        .join(sets, "row_key")
    )


def _filter_unresolved_buckets(
    buckets: DataFrame,
    cliques: DataFrame,
    settings: JoinSettings,
    tables: WorkingTables,
) -> DataFrame:
    """Add the ``largest`` clique to each large bucket, and drop buckets that it fully covers."""
    largest_cliques = (
        buckets.filter(col("size") > settings.small_bucket)
        .join(cliques, "set_no")
        .groupBy("path", "clique")
        .count()
        .groupBy("path")
        .agg(F.max(struct("count", "clique")).alias("largest"))
    )
    return buckets.join(tables.lookup(largest_cliques), "path", "left").filter(
        "size > nvl(largest.count, 0)"
    )


def _build_sketch_tiles(members: DataFrame, settings: JoinSettings) -> DataFrame:
    """Assign each bucket member a ``block``, with one row per ``other`` block to compare against.

    The bucket's largest clique occupies the last blocks, which are not compared with each other.
    """
    non_clique_blocks = (
        f"ceil((size - nvl(largest.count, 0)) / {settings.sketch_block})"
    )
    clique_blocks = f"ceil(nvl(largest.count, 0) / {settings.sketch_block})"
    in_clique = "clique = largest.clique"
    set_hash = "xxhash64(set_no)"
    return members.selectExpr(
        "*",
        f"if({in_clique}, {non_clique_blocks} + pmod({set_hash}, {clique_blocks}), pmod({set_hash}, {non_clique_blocks})) AS block",
        f"explode(sequence(0, {non_clique_blocks} + if({in_clique}, 0, {clique_blocks}) - 1)) AS other",
    )


def _get_block_slices(
    low: int, high: int, blocks: tuple[int, ...]
) -> tuple[slice, slice]:
    """Return the row slices of a tile's two blocks. The rows must be sorted by block."""
    return slice(0, blocks.count(low)), slice(len(blocks) - blocks.count(high), None)


def _find_candidate_labels(
    members: DataFrame, settings: JoinSettings, only_least: bool
) -> DataFrame:
    """Compare the sketches within each bucket, and list the ``labels`` of each set's candidates.

    ``members`` holds the unresolved buckets with each set's ``clique``, ``sketch`` and ``label``.
    Pairs with equal ``peers`` belong to the same set or clique and are not candidates.
    """
    max_differences = settings.max_differences

    def compare_sketches(tile: tuple, rows: Iterator[tuple]) -> Iterator[tuple]:
        blocks, set_nos, peers, labels, sketches = zip(*rows)
        left, right = _get_block_slices(*tile[1:], blocks)
        if not (blocks[left] and blocks[right]):
            return
        is_candidate = (
            shingles.count_sketch_differences(sketches[left], sketches[right])
            <= max_differences
        )
        is_candidate &= np.not_equal.outer(peers[left], peers[right])
        directions = [(left, right, is_candidate), (right, left, is_candidate.T)]
        if tile[1] == tile[2]:
            directions.pop()
        for source, target, matches in directions:
            unique_labels, starts = np.unique(labels[target], return_index=True)
            label_matches = np.logical_or.reduceat(matches, starts, axis=1)
            for row in np.flatnonzero(label_matches.any(axis=1)):
                candidate_labels = unique_labels[label_matches[row]]
                yield set_nos[source.start + row], (
                    candidate_labels[:1] if only_least else candidate_labels
                ).tolist()

    tiles = _build_sketch_tiles(members, settings).selectExpr(
        *("path", "least(block, other) AS low", "greatest(block, other) AS high"),
        *("block", "set_no", "nvl(clique, set_no) AS peers", "label", "sketch"),
    )
    schema = "set_no bigint, labels array<bigint>"
    return per_group(
        tiles,
        ["path", "low", "high"],
        compare_sketches,
        schema,
        order=["block", "label"],
    )


def _build_text_tiles(
    sets: DataFrame,
    buckets: DataFrame,
    cliques: DataFrame,
    settings: JoinSettings,
    tables: WorkingTables,
) -> DataFrame:
    """Assign a ``block`` to each set with candidates, and list their blocks in ``partners``.

    Sets with the same smallest candidate share blocks, so most texts are shuffled only once.
    Each clique gets its own blocks, which are never paired with each other.
    """
    cliques = broadcast_if_small(cliques.select("set_no", "clique"), cliques.count())
    buckets = _filter_unresolved_buckets(buckets, cliques, settings, tables)
    sets = sets.join(cliques, "set_no", "left")
    comparison_cols = ("set_no", "clique", "sketch")
    labelled_by_set = buckets.join(
        sets.selectExpr(*comparison_cols, "set_no AS label"), "set_no"
    )
    grouped_sets = tables.store(
        _find_candidate_labels(labelled_by_set, settings, only_least=True)
        .groupBy("set_no")
        .agg(expr("least(set_no, min(labels[0])) AS home"))
        .join(sets.select(*comparison_cols, "row_key", "copies", "n_bytes"), "set_no")
        .withColumn("home", expr("nvl(-1 - clique, home)"))
    )
    block_count_sql = settings.text_blocks_sql("count(*)", "sum(n_bytes)")
    block_counts = grouped_sets.groupBy("home").agg(
        expr(block_count_sql).alias("block_count")
    )
    block_assignments = grouped_sets.join(
        tables.lookup(block_counts), "home"
    ).withColumn("block", expr("xxhash64(home, pmod(xxhash64(set_no), block_count))"))
    labelled_by_block = buckets.join(
        block_assignments.selectExpr(*comparison_cols, "block AS label"), "set_no"
    )
    # Most of a set's buckets return the same list, so deduplicate whole lists before the shuffle.
    candidate_blocks = (
        _find_candidate_labels(labelled_by_block, settings, only_least=False)
        .groupBy("set_no")
        .agg(array_distinct(flatten(collect_set("labels"))).alias("partners"))
    )
    set_metadata = block_assignments.select(
        "set_no", "row_key", "copies", "block", "clique"
    )
    return tables.store(set_metadata.join(candidate_blocks, "set_no"))


def _find_local_roots(near: np.ndarray, far: np.ndarray, size: int) -> np.ndarray:
    """Return each node's connected-component root, given edges from ``near`` to ``far``.

    Hooks each root onto a smaller neighbour and compresses paths until no edge spans two trees.
    """
    roots = np.arange(size)
    while (roots[near] != roots[far]).any():
        np.minimum.at(
            roots,
            np.maximum(roots[near], roots[far]),
            np.minimum(roots[near], roots[far]),
        )
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots


def _compute_exact_links(
    documents: DataFrame,
    tiles: DataFrame,
    settings: JoinSettings,
    tables: WorkingTables,
) -> DataFrame:
    """Return the linked document count and component ``root`` for each linked set in each tile.

    Each pair of sets belongs to only one tile, so counts can be summed across tiles. Links within
    a clique are excluded.
    """

    def verify_candidates(tile: tuple, rows: Iterator[tuple]) -> Iterator[tuple]:
        blocks, set_nos, peers, copies, texts = zip(*rows)
        left, right = _get_block_slices(*tile, blocks)
        shingle_sets = [
            shingles.shingle_set(text, settings.shingle_words) for text in texts
        ]
        is_similar = (
            shingles.compute_jaccard_similarities(shingle_sets, left, right)
            >= settings.threshold
        )
        src, dst = np.nonzero(
            is_similar & np.not_equal.outer(peers[left], peers[right])
        )
        dst += right.start
        src, dst, copies = src[src < dst], dst[src < dst], np.array(copies)
        link_counts = np.bincount(
            np.r_[src, dst], copies[np.r_[dst, src]], len(shingle_sets)
        )
        roots = _find_local_roots(src, dst, len(shingle_sets))
        min_set_nos = np.array(set_nos)
        np.minimum.at(min_set_nos, roots, set_nos)
        return (
            (set_nos[row], int(link_counts[row]), min_set_nos[roots[row]])
            for row in np.flatnonzero(link_counts)
        )

    tile_rows = (
        _with_texts(documents, tiles)
        .withColumn("other", explode("partners"))
        .selectExpr(
            *("least(block, other) AS low", "greatest(block, other) AS high"),
            *("block", "set_no", "nvl(clique, set_no) AS peers", "copies", "text"),
        )
    )
    schema = "set_no bigint, links bigint, root bigint"
    return tables.store(
        per_group(
            tile_rows,
            ["low", "high"],
            verify_candidates,
            schema,
            order=["block", "set_no"],
        )
    )


def _aggregate_linked_texts(
    sets: DataFrame, links: DataFrame, tables: WorkingTables
) -> DataFrame:
    """Return ``n_links``, ``class_size`` and the class's ``first`` row per duplicate or linked text."""
    roots = find_connected_components(links.select("set_no", "root")).withColumnRenamed(
        "node", "set_no"
    )
    linked_sets = tables.store(
        sets.join(
            links.groupBy("set_no").agg(F.sum("links").alias("links")), "set_no", "left"
        )
        .join(roots, "set_no", "left")
        .selectExpr(
            *("text_key", "doc_id", "row_key", "copies", "nvl(root, set_no) AS root"),
            "copies - 1 + nvl(links, 0) AS n_links",
        )
        .filter("n_links > 0")
    )
    classes = linked_sets.groupBy("root").agg(
        expr("min(struct(isnull(doc_id) AS unnamed, doc_id, row_key)) AS first"),
        F.sum("copies").alias("class_size"),
    )
    return linked_sets.select("text_key", "root", "n_links").join(
        tables.lookup(classes), "root"
    )


def _assign_similarity_classes(
    documents: DataFrame, settings: JoinSettings
) -> DataFrame:
    """Return the output of ``compute_similarity_classes`` plus ``row_key`` and ``keeper``.

    ``keeper`` is the row key of the class's canonical row.
    """
    with WorkingTables(documents.sparkSession) as tables:
        signatures = tables.store(
            _compute_signatures(documents, settings.shingle_words)
        )
        sets = tables.store(_deduplicate_sets(signatures))
        buckets = build_candidate_buckets(sets, settings, tables)
        cliques = find_cliques(
            buckets, sets, partial(_with_texts, documents), settings, tables
        )
        tiles = _build_text_tiles(sets, buckets, cliques, settings, tables)
        links = _compute_exact_links(documents, tiles, settings, tables)
        links = links.unionByName(cliques.withColumnRenamed("clique", "root"))
        joined = signatures.join(
            tables.lookup(_aggregate_linked_texts(sets, links, tables)),
            "text_key",
            "left",
        )
        classified = joined.selectExpr(
            "doc_id",
            "nvl(first.doc_id, doc_id) AS class_id",
            "nvl(n_links, 0) AS n_links",
            "nvl(class_size, 1) AS class_size",
            "row_key",
            "first.row_key AS keeper",
        )
        return materialise(classified)


def compute_similarity_classes(
    documents: DataFrame, settings: JoinSettings = JoinSettings()
) -> DataFrame:
    """Return only ``doc_id``, ``class_id``, ``n_links`` and ``class_size`` for each input row.

    Two rows are linked if the Jaccard similarity of their shingle sets is at least the threshold.
    ``n_links`` counts the other rows linked to a row, including exact duplicates. A class is a
    connected component of the links, identified by its smallest ``doc_id``. Links have no false
    positives, and the false negative probability per link is at most 1 - ``settings.recall``.

    Words are split on ASCII whitespace and are case-sensitive. A text shorter than a shingle
    counts as one shingle, so null, empty and blank texts are all linked to each other. Repeated
    rows count as exact duplicates. ``class_id`` is null only if the class has no non-null
    ``doc_id``. Texts are compared in full. ``documents`` is scanned twice, or three times if it
    contains a large group of near duplicates.
    """
    return _assign_similarity_classes(documents, settings).drop("row_key", "keeper")


def drop_near_duplicates(
    documents: DataFrame, settings: JoinSettings = JoinSettings()
) -> DataFrame:
    """Keep only the row with the smallest ``doc_id`` in each class, preserving all columns.

    Ties are broken by a hash of the text, and duplicate rows are reduced to one.
    """
    key_col = unused_column_prefix(documents)
    keep_count_col = unused_column_prefix(documents) + "_stays"
    linked_rows = _assign_similarity_classes(documents, settings).filter("n_links > 0")
    dedup_keys = materialise_lookup(
        linked_rows.groupBy(col("row_key").alias(key_col))
        .agg(count_if(col("row_key") == col("keeper")).alias(keep_count_col))
        .filter(col(keep_count_col) != 1)
    )
    keyed = with_struct_fields(documents, struct(_row_key().alias(key_col)))
    deduplicated = keyed.join(dedup_keys, key_col, "anti")
    repeated_keys = dedup_keys.filter(col(keep_count_col) > 1)
    if not repeated_keys.isEmpty():
        deduplicated = deduplicated.unionByName(
            keyed.join(repeated_keys, key_col, "semi").dropDuplicates([key_col])
        )
    return deduplicated.drop(key_col)


def near_duplicate_classes(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each document's class of exact and near duplicates, and its link count."""
    return compute_similarity_classes(read_documents(spark, input_dir))
