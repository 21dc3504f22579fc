"""Detect large cliques of near-duplicates without pairwise comparison.

A bucket that splitting can't shrink mostly holds variants of one text. That text's shingles (the
cluster centre) are estimated from a small sample, and each member is compared with the centre
once. Members close enough to it are guaranteed to be similar to each other, so their link counts
follow from the clique size. The sample only affects performance: every pair outside a clique is
still compared.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import compress

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from wattmart.functions import alias_expressions
from wattmart.llm import shingles
from wattmart.llm.batches import per_group
from wattmart.llm.chosen_path import JoinSettings
from wattmart.llm.components import find_connected_components
from wattmart.llm.tables import WorkingTables

# Maximum number of texts sampled per connected component to find its cluster centres.
CENTRE_SAMPLE_SIZE = 24


def _find_bucket_components(
    large_buckets_df: DataFrame, work: WorkingTables
) -> DataFrame:
    """Label each set with its connected component (``crowd``), linking sets by large buckets."""
    min_set_df = work.lookup(
        large_buckets_df.groupBy("path").agg(F.min("set_no").alias("least"))
    )
    roots_df = find_connected_components(
        large_buckets_df.join(min_set_df, "path").select("set_no", "least")
    )
    return roots_df.selectExpr(
        "explode(array(node, root)) AS set_no", "root AS crowd"
    ).distinct()


def _assign_blocks(
    members_df: DataFrame, settings: JoinSettings, work: WorkingTables
) -> DataFrame:
    """Hash-partition each component into bounded blocks and flag the sample they all share."""
    slots_df = members_df.groupBy(
        "crowd", expr(f"pmod(xxhash64(set_no), {CENTRE_SAMPLE_SIZE})")
    ).agg(
        *alias_expressions(
            drawn="min_by(set_no, xxhash64(set_no))",
            size="count(*)",
            n_bytes="sum(n_bytes)",
        )
    )
    block_count = settings.text_blocks_sql("sum(size)", "sum(n_bytes)")
    components_df = slots_df.groupBy("crowd").agg(
        *alias_expressions(sample="collect_list(drawn)", n_blocks=block_count)
    )
    return members_df.join(work.lookup(components_df), "crowd").selectExpr(
        *("crowd", "set_no", "row_key", "copies", "n_blocks"),
        "pmod(xxhash64(set_no), n_blocks) AS own_block",
        "array_contains(sample, set_no) AS sampled",
    )


def find_cliques(
    buckets_df: DataFrame,
    sets: DataFrame,
    with_texts: Callable[[DataFrame], DataFrame],
    settings: JoinSettings,
    work: WorkingTables,
) -> DataFrame:
    """Return one row of ``set_no``, ``clique`` and ``links`` for each set in a clique.

    ``clique`` is the clique's minimum ``set_no``, and ``links`` counts the set's links within it.
    ``with_texts`` adds ``text`` to a materialised table that has the sets' ``row_key``. Cost scales
    with the number of sets in large buckets. If there are no large buckets, the result is empty.
    """
    large_buckets_df = buckets_df.filter(col("size") > settings.small_bucket)
    if not large_buckets_df.count():
        return sets.selectExpr("set_no", "set_no AS clique", "copies AS links").limit(0)

    def assign_to_centres(key: tuple, rows: Iterator[tuple]) -> Iterator[tuple]:
        component_id, block = key
        set_nos, copies, own_blocks, sample_mask, texts = zip(*rows)
        shingle_sets = [
            shingles.shingle_set(text, settings.shingle_words) for text in texts
        ]
        centres = shingles.find_cluster_centres(
            list(compress(shingle_sets, sample_mask)), settings.threshold
        )
        for set_no, n_copies, own_block, shingle_set in zip(
            set_nos, copies, own_blocks, shingle_sets
        ):
            matches = [
                shingles.is_near_centre(shingle_set, centre, settings.threshold)
                for centre in centres
            ]
            if own_block == block and any(matches):
                yield component_id, matches.index(True), set_no, n_copies

    members_df = _find_bucket_components(large_buckets_df, work).join(
        sets.drop("signature", "sketch"), "set_no"
    )
    blocks_df = with_texts(
        work.store(_assign_blocks(work.store(members_df), settings, work))
    ).selectExpr(
        "explode(if(sampled, sequence(0, n_blocks - 1), array(own_block))) AS block",
        *("crowd", "set_no", "copies", "own_block", "sampled", "text"),
    )
    schema = "crowd bigint, centre int, set_no bigint, copies bigint"
    assigned_df = work.store(
        per_group(
            blocks_df, ["crowd", "block"], assign_to_centres, schema, order=["set_no"]
        )
    )
    totals_df = assigned_df.groupBy("crowd", "centre").agg(
        *alias_expressions(clique="min(set_no)", total="sum(copies)")
    )
    cliques_df = assigned_df.join(work.lookup(totals_df), ["crowd", "centre"])
    return work.store(
        cliques_df.selectExpr("set_no", "clique", "total - copies AS links")
    )
