"""Exact Jaccard similarity self-join on word shingles, and near-duplicate clustering built on it.

1. Exact duplicates are represented by their smallest id. Frequent texts are deduplicated map-side, before any shuffle.
2. Prefixes are computed for each distinct text under several global shingle orderings. Most texts have enough unique
   shingles to fill the whole prefix and are pruned here.
3. The remaining texts are blocked into families of likely near duplicates, which are split into tiles of bounded size.
   A join on ids and prefixes finds the candidate families that pass the prefix filter under every ordering. Shingle
   sets are shuffled only after this step, and never once per pair of texts.
4. Each pair of tiles forms a comparison cell, where the filters are intersected exactly and candidates are verified.

Texts are split into words on ASCII whitespace, and only A to Z are lowercased. A text with fewer words than the shingle
width has a single shingle containing all its words. A null or blank text has no shingles and matches nothing, not even
its duplicates. Shingles are compared by 64-bit hash. Ids are integers; rows that share an id are treated as versions
of one document.
"""

from __future__ import annotations

from fractions import Fraction
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from featuremill.functions.expressions import column
from featuremill.llm.batches import null_to_empty
from featuremill.llm.prefix_filters import (
    ORDERS,
    PARITY_WORDS,
    PROFILE_SCHEMA,
    find_similar_pairs_in_cell,
    profile_sets,
)
from featuremill.llm.shingles import map_shingle_sets
from featuremill.operators.graphs import connected_components, merge_components
from featuremill.operators.joins import lookup_join
from featuremill.runtime import checkpoint

# Approximate number of shingles per tile. Each text counts as at least MIN_TEXT_WEIGHT shingles.
TILE_WEIGHT = 1 << 17
MIN_TEXT_WEIGHT = 256

# Texts whose duplicates exceed this total size are deduplicated map-side. ROW_BYTES is the per-row overhead.
MAX_DUPLICATE_BYTES = 1 << 16
ROW_BYTES = 64

# Target number of a shingle's postings per salt bucket (``lane``) in the self-join.
POSTINGS_PER_LANE = 1024

CELL_COLUMNS = ["cell", "side", "node", "size", "shared", "in_prefix"]


class _Corpus(NamedTuple):
    """``members``: every row's ``id``, ``node`` and text ``key``. ``profiles``: one row per distinct text."""

    members: DataFrame
    profiles: DataFrame
    threshold: Fraction


def _node_id(key: str, text: str) -> Column:
    """Return a row's graph node id: its document id, or a hash of its text if the id is null."""
    return F.coalesce(column(key).cast("bigint"), F.xxhash64(column(text))).alias(
        "node"
    )


def _deduplicate_frequent_texts(
    rows: DataFrame, members: DataFrame
) -> tuple[DataFrame, int]:
    """Return ``key``, ``node`` and ``text`` rows with frequent texts deduplicated, and their total size in bytes.

    The lookup table holds only the few frequent texts, so the join does not need to shuffle the other texts.
    """
    row_bytes = F.col("bytes").cast("bigint") + ROW_BYTES
    aggs = [
        F.min("node").alias("node"),
        F.max(row_bytes).alias("once"),
        F.sum(row_bytes).alias("total"),
    ]
    text_stats = checkpoint(members.groupBy("key").agg(*aggs))
    is_frequent = F.col("total") - F.col("once") > MAX_DUPLICATE_BYTES
    total_bytes = (
        text_stats.agg(
            F.sum(F.when(is_frequent, F.col("once")).otherwise(F.col("total")))
        ).first()[0]
        or 0
    )
    hot_keys = text_stats.where(is_frequent).select("key", "node")
    infrequent = lookup_join(
        rows.select("key", "node", "text"),
        hot_keys.select("key"),
        ["key"],
        "left_anti",
        ["node"],
    )
    frequent = lookup_join(
        rows.selectExpr("key", "node AS own", "text"),
        hot_keys,
        ["key"],
        spread_by=["own"],
    )
    return infrequent.unionByName(frequent.drop("own").distinct()), total_bytes


def _profile_corpus(
    docs: DataFrame, width: int, threshold: float, key: str, text: str
) -> _Corpus:
    if width < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "a shingle needs a word or more, and the threshold must be above 0 and at most 1"
        )
    exact_threshold = Fraction(threshold).limit_denominator(1_000_000)
    text_col = null_to_empty(column(text))
    rows = docs.select(
        column(key).cast("bigint"),
        _node_id(key, text),
        F.unhex(F.md5(text_col)),
        text_col,
    )
    rows = rows.toDF("id", "node", "key", "text")
    members = checkpoint(
        rows.selectExpr("id", "node", "key", "octet_length(text) AS bytes")
    )
    texts, total_bytes = _deduplicate_frequent_texts(rows, members)
    profile_fn = partial(profile_sets, threshold=exact_threshold)
    profiles = map_shingle_sets(
        texts, total_bytes, width, profile_fn, from_arrow_schema(PROFILE_SCHEMA)
    )
    return _Corpus(members.drop("bytes"), checkpoint(profiles), exact_threshold)


def _compare_cells(cells: DataFrame, threshold: Fraction, spanning: bool) -> DataFrame:
    """Return the similarity edges (``a``, ``b``) in each cell, or only a spanning forest if ``spanning`` is set."""

    def compare_cell(cell: pa.Table) -> pa.Table:
        nodes = cell["node"].to_numpy()
        left, right, similarity = find_similar_pairs_in_cell(cell, threshold)
        if not spanning:
            return pa.table(
                {"a": nodes[left], "b": nodes[right], "similarity": similarity}
            )
        roots = nodes[merge_components(np.arange(len(nodes)), left, right)]
        return pa.table({"a": roots, "b": nodes}).filter(roots != nodes)

    schema = (
        "a bigint, b bigint" if spanning else "a bigint, b bigint, similarity double"
    )
    return (
        cells.select(*CELL_COLUMNS).groupBy("cell").applyInArrow(compare_cell, schema)
    )


def _with_tiles(profiles: DataFrame, tile_weight: int) -> DataFrame:
    """Add ``tiles``, the tile count of the text's family, and ``tile``, the text's hash-assigned tile index."""
    tiles = F.ceil(
        F.sum(F.greatest("size", F.lit(MIN_TEXT_WEIGHT))) / tile_weight
    ).alias("tiles")
    sized = lookup_join(
        profiles,
        profiles.groupBy("family").agg(tiles).where("tiles > 1"),
        ["family"],
        "left",
        ["node"],
    )
    return sized.na.fill(1, ["tiles"]).withColumn(
        "tile", F.expr("pmod(xxhash64(node), tiles)")
    )


def _build_postings(profiles: DataFrame) -> DataFrame:
    """Build an inverted index of the prefix shingles that occur in more than one family.

    Returns one row per ``unit`` and ``shingle``, with the shingle's salt bucket count in ``lanes``.
    """
    unique_count = F.expr("size - length(shared) DIV 8 AS own")
    exploded = profiles.select(
        "*", unique_count, F.posexplode("prefix").alias("place", "shingle")
    )
    by_family = exploded.groupBy("shingle", "family").agg(
        F.expr("if(max(unit) IS NULL, 1, count(*)) AS units")
    )
    num_buckets = F.ceil(F.sum("units") / POSTINGS_PER_LANE).alias("lanes")
    cross_family = (
        by_family.groupBy("shingle")
        .agg(num_buckets, F.count("*").alias("families"))
        .where("families > 1")
    )
    postings = lookup_join(
        exploded, cross_family.drop("families"), ["shingle"], spread_by=["node"]
    )
    return postings.groupBy("shingle", "lanes", "family", "unit").agg(
        *map(
            F.expr,
            [
                "bool_or(place < lead) AS leads",
                "min(size) AS least",
                "max(size) AS most",
                "min(own) AS own",
            ],
        ),
        *(F.expr(f"bit_or(masks[{i}]) AS mask_{i}") for i in range(ORDERS - 1)),
        *(
            F.expr(f"bit_{op}(parities[{i}]) AS {op}_{i}")
            for i in range(PARITY_WORDS)
            for op in ("and", "or")
        ),
    )


def _find_candidate_families(profiles: DataFrame, threshold: Fraction) -> DataFrame:
    """Pair each ``family`` and ``unit`` with the ``other`` families that may contain a similar text."""
    numer, denom = threshold.as_integer_ratio()
    parity_diff_template = (
        "bit_count((a.and_{0} & ~b.or_{0}) | (b.and_{0} & ~a.or_{0}))"
    )
    min_distance = " + ".join(
        ["a.own", "b.own", *map(parity_diff_template.format, range(PARITY_WORDS))]
    )
    filters = [
        f"a.family != b.family AND if(a.leads, a.least <= b.most, false) AND {denom} * a.most >= {numer} * b.least",
        *(f"a.mask_{i} & b.mask_{i} != 0" for i in range(ORDERS - 1)),
        f"({min_distance}) * {denom + numer} <= (a.most + b.most) * {denom - numer}",
    ]
    postings = checkpoint(_build_postings(profiles))
    replicated = postings.selectExpr(
        "*", "explode(sequence(0L, lanes - 1)) AS lane"
    ).alias("a")
    salted = postings.selectExpr(
        "*", "pmod(xxhash64(family, unit), lanes) AS lane"
    ).alias("b")
    candidates = replicated.join(salted.hint("merge"), ["shingle", "lane"]).where(
        " AND ".join(filters)
    )
    both_directions = "stack(2, a.family, a.unit, b.family, b.family, b.unit, a.family) AS (family, unit, other)"
    return candidates.selectExpr(both_directions).distinct()


def _build_comparison_cells(tiled: DataFrame, threshold: Fraction) -> DataFrame:
    """Assign texts to a ``cell`` and ``side`` for each pair of tiles in which they may have a match.

    A multi-tile family is filtered as a single unit; other texts are filtered individually. A ``settled`` family is
    already connected, so it is not compared with itself.
    """
    profiles = tiled.withColumn("unit", F.when(F.col("tiles") == 1, F.col("node")))
    tiles = checkpoint(
        profiles.groupBy("family", "tile").agg(
            F.count_if(~F.col("settled")).alias("open")
        )
    )
    unresolved_families = (
        tiles.groupBy("family").agg(F.sum("open").alias("open")).where("open > 1")
    )
    intra_family = (
        profiles.select("family", "unit").distinct().join(unresolved_families, "family")
    )
    candidates = _find_candidate_families(profiles, threshold).union(
        intra_family.select("family", "unit", "family")
    )
    candidate_tiles = candidates.join(
        tiles.selectExpr("family AS other", "(family, tile) AS theirs"), "other"
    )
    join_key = "(family, tile, unit) AS place"
    tile_pairs = candidate_tiles.join(tiles, "family").selectExpr(
        join_key, "theirs", "(family, tile) AS ours"
    )
    cell_exprs = [
        "string((least(ours, theirs), greatest(ours, theirs))) AS cell",
        "int(ours > theirs) AS side",
    ]
    return tile_pairs.selectExpr("place", *cell_exprs).join(
        profiles.selectExpr("*", join_key), "place"
    )


def _find_links(tiled: DataFrame, threshold: Fraction, spanning: bool) -> DataFrame:
    return _compare_cells(
        _build_comparison_cells(tiled, threshold), threshold, spanning
    )


def _find_spanning_links(
    profiles: DataFrame, threshold: Fraction, tile_weight: int
) -> DataFrame:
    """Return a reduced edge set with the same connected components as the full similarity graph.

    Each multi-tile family is first compared with its most central text. Texts that match the same centre, or connected
    centres, need no comparison with each other, so a cluster of near duplicates takes linear time.
    """
    tiled = _with_tiles(profiles, tile_weight)
    multi_tile = tiled.where("tiles > 1")
    centre_agg = F.max_by(
        F.struct(*tiled.columns), F.struct("centrality", "key")
    ).alias("centre")
    centres = checkpoint(
        multi_tile.groupBy("family").agg(centre_agg).select("centre.*")
    )
    if centres.isEmpty():
        return _find_links(tiled, threshold, spanning=True)

    replicated = centres.withColumn(
        "tile", F.expr("explode(sequence(0L, tiles - 1))")
    ).withColumn("side", F.lit(0))
    cells = replicated.unionByName(multi_tile.withColumn("side", F.lit(1)))
    member_edges = _compare_cells(
        cells.selectExpr("*", "string((family, tile)) AS cell"),
        threshold,
        spanning=False,
    )
    centre_edges = _find_links(
        centres.withColumn("tile", F.lit(0)), threshold, spanning=True
    )
    roots = lookup_join(
        member_edges,
        connected_components(centre_edges).toDF("a", "root"),
        ["a"],
        "left",
        ["b"],
    )
    edges = checkpoint(roots.selectExpr("coalesce(root, a) AS a", "b"))

    rooted = lookup_join(
        profiles,
        edges.groupBy(F.col("b").alias("node")).agg(F.min("a").alias("a")),
        ["node"],
        "left",
    )
    regrouped = rooted.withColumns(
        {"settled": F.col("a").isNotNull(), "family": F.coalesce("a", "family")}
    )
    return edges.union(
        _find_links(_with_tiles(regrouped, tile_weight), threshold, spanning=True)
    )


def _select_candidate_profiles(corpus: _Corpus) -> DataFrame:
    return corpus.profiles.where("family IS NOT NULL").withColumn(
        "settled", F.lit(False)
    )


def _assign_components(corpus: _Corpus, tile_weight: int) -> DataFrame:
    """Return every member with its shingle set ``size`` and the ``root`` node of its connected component."""
    labels = connected_components(
        _find_spanning_links(
            _select_candidate_profiles(corpus), corpus.threshold, tile_weight
        )
    )
    texts = corpus.profiles.select("key", "node", "size").join(labels, "node", "left")
    roots = texts.selectExpr("key", "size", "coalesce(component, node) AS root")
    members = lookup_join(corpus.members, roots, ["key"], spread_by=["node"])
    return checkpoint(
        members.selectExpr(
            "id", "node", "key", "size", "if(size = 0, node, root) AS root"
        )
    )


def _count_links(corpus: _Corpus, tile_weight: int) -> DataFrame:
    """Return the per-row degree, ``n_links``, of each text ``key`` with a match. Pairs are counted within each cell."""
    threshold = corpus.threshold

    def count_cell_links(cell: pa.Table) -> pa.Table:
        left, right, _ = find_similar_pairs_in_cell(cell, threshold)
        neighbour_weights = cell["copies"].to_numpy()[np.append(right, left)]
        degrees = np.bincount(
            np.append(left, right), neighbour_weights, len(cell)
        ).astype(np.int64)
        return pa.table({"key": cell["key"], "links": degrees}).filter(degrees > 0)

    dup_counts = checkpoint(
        corpus.members.groupBy("key")
        .agg(F.count("*").alias("copies"))
        .where("copies > 1")
    )
    weighted = lookup_join(
        _select_candidate_profiles(corpus), dup_counts, ["key"], "left"
    ).na.fill(1, ["copies"])
    cells = _build_comparison_cells(
        _with_tiles(weighted, tile_weight), threshold
    ).select(*CELL_COLUMNS, "key", "copies")
    near_links = cells.groupBy("cell").applyInArrow(
        count_cell_links, "key binary, links bigint"
    )
    exact_links = dup_counts.join(
        corpus.profiles.where("size > 0"), "key", "left_semi"
    ).selectExpr("key", "copies - 1")
    return (
        near_links.union(exact_links)
        .groupBy("key")
        .agg(F.sum("links").alias("n_links"))
    )


def similarity_groups(
    docs: DataFrame,
    width: int = 5,
    threshold: float = 0.8,
    key: str = "doc_id",
    text: str = "text",
    tile_weight: int = TILE_WEIGHT,
    count_links: bool = False,
) -> DataFrame:
    """Assign each row to a connected component of the similarity graph.

    Returns ``key``, ``n_shingles``, ``component_id`` (the smallest id in the component) and ``component_size``.
    Rows with null ids are matched normally; a component with only null ids has a null ``component_id``. Duplicate
    rows are preserved, other columns are ignored regardless of name, and empty input produces empty output.

    ``count_links`` adds ``n_links``, the number of other rows similar to each row, including exact duplicates. This
    does not materialise a row per pair, but takes quadratic time within a cluster of near duplicates.
    """
    corpus = _profile_corpus(docs, width, threshold, key, text)
    members = _assign_components(corpus, tile_weight)
    groups = (
        members.groupBy("root")
        .agg(F.min("id").alias("least"), F.count("*").alias("members"))
        .where("members > 1")
    )
    if count_links:
        members = lookup_join(
            members, _count_links(corpus, tile_weight), ["key"], "left", ["node"]
        )
    return lookup_join(members, groups, ["root"], "left", ["node"]).select(
        F.col("id").alias(key),
        F.col("size").alias("n_shingles"),
        F.coalesce("least", "id").alias("component_id"),
        F.coalesce("members", F.lit(1)).alias("component_size"),
        *([F.coalesce("n_links", F.lit(0)).alias("n_links")] if count_links else []),
    )


def similar_pairs(
    docs: DataFrame,
    width: int = 5,
    threshold: float = 0.8,
    key: str = "doc_id",
    text: str = "text",
    tile_weight: int = TILE_WEIGHT,
) -> DataFrame:
    """Return all similar pairs of distinct texts as ``left_id`` < ``right_id``, with their ``similarity``.

    Each text is represented by its smallest id, and its exact duplicates are paired only with that id. Rows with null
    ids are excluded.
    """
    corpus = _profile_corpus(
        docs.where(column(key).isNotNull()), width, threshold, key, text
    )
    links = _find_links(
        _with_tiles(_select_candidate_profiles(corpus), tile_weight),
        corpus.threshold,
        spanning=False,
    )
    canonical = corpus.profiles.where("size > 0").selectExpr("key", "node AS a")
    duplicates = lookup_join(
        corpus.members, canonical, ["key"], spread_by=["node"]
    ).selectExpr("a", "node AS b", "1D")
    pairs = links.union(duplicates.distinct()).where("a != b")
    return pairs.selectExpr(
        "least(a, b) AS left_id", "greatest(a, b) AS right_id", "similarity"
    )


def drop_near_duplicates(
    docs: DataFrame,
    width: int = 5,
    threshold: float = 0.8,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Keep the row with the smallest id, unchanged, from each :func:`similarity_groups` component."""
    members = _assign_components(
        _profile_corpus(docs, width, threshold, key, text), TILE_WEIGHT
    )
    canonical_node = F.coalesce(F.min("id"), F.min("node")).alias("keeper")
    groups = (
        members.groupBy("root")
        .agg(canonical_node, F.count("*").alias("members"))
        .where("members > 1")
    )
    grouped = lookup_join(members, groups.drop("members"), ["root"], spread_by=["node"])
    canonical_counts = grouped.groupBy("node").agg(
        F.expr("count_if(node = keeper) AS staying")
    )
    duplicate_nodes = checkpoint(canonical_counts.where("staying != 1"))

    rows = docs.select(_node_id(key, text), F.struct("*").alias("row"))
    deduplicated = lookup_join(
        rows, duplicate_nodes.select("node"), ["node"], "left_anti"
    )
    multi_version_nodes = duplicate_nodes.where("staying > 1").select("node")
    if not multi_version_nodes.isEmpty():
        versions = lookup_join(
            rows, multi_version_nodes, ["node"], "left_semi"
        ).groupBy("node")
        deduplicated = deduplicated.union(
            versions.agg(F.min_by("row", F.xxhash64(F.col("row")[text])))
        )
    return deduplicated.select("row.*")
