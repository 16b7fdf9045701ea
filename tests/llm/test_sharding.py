"""Shard assignment is balanced, stable, and matches a sequential consistent hashing reference."""

import zlib
from bisect import bisect_left
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from featuremill.llm.queries import document_shards, read_corpus_table
from featuremill.llm.sharding import (
    MAX_POINTS,
    assign_shards,
    build_hash_ring,
    shard_capacities,
    write_shards,
)
from tests.llm.texts import EDGE_CASE_TEXTS
from tests.support import to_sorted_pandas, stored


def reference_ring_assignment(hashes, ring, capacities):
    """Assign each key to the next shard on the ring with spare capacity, retrying overflow keys in later rounds.

    ``hashes`` maps each key to its ring position and a tiebreaker.
    """
    ring = sorted(ring, key=lambda point: point.point)
    starts = {
        key: bisect_left(ring, key_hash[0], key=lambda point: point.point) % len(ring)
        for key, key_hash in hashes.items()
    }
    shard_keys, assignments = defaultdict(list), {}
    while unassigned := hashes.keys() - assignments.keys():
        has_capacity = [
            len(shard_keys[shard]) < capacity
            for shard, capacity in enumerate(capacities)
        ]
        for key in sorted(
            unassigned,
            key=lambda key: (
                ring[starts[key]].replica,
                ring[starts[key]].arc,
                hashes[key],
            ),
        ):
            shard = next(
                point.owner
                for point in ring[starts[key] :] + ring
                if has_capacity[point.owner]
            )
            if len(shard_keys[shard]) < capacities[shard]:
                assignments[key] = shard, len(shard_keys[shard])
                shard_keys[shard].append(key)
    return assignments


def assert_balanced(result, num_shards):
    sizes = result.groupby("shard").size().reindex(range(num_shards), fill_value=0)
    assert sizes.max() - sizes.min() <= 1 and sizes.sum() == len(result)
    assert all(
        sorted(slots) == list(range(len(slots)))
        for _, slots in result.groupby("shard").slot
    )


@pytest.mark.parametrize(
    ("rows", "shards", "virtual_nodes", "slack"),
    [(1003, 12, 5, 0), (900, 7, 1, 0.2), (5, 9, 3, 0), (40, 1, 1, 0)],
)
def test_assignment_matches_reference(spark, rows, shards, virtual_nodes, slack):
    keys_df = spark.range(rows, numPartitions=3).withColumn("drawn", F.xxhash64("id"))
    result = assign_shards(keys_df, "id", shards, slack, virtual_nodes).collect()
    ring = build_hash_ring(spark, shards, virtual_nodes).collect()
    hashes = {key: (key_hash, 0) for key, key_hash in keys_df.collect()}
    expected = reference_ring_assignment(
        hashes, ring, shard_capacities(rows, shards, slack)
    )
    assert (
        len(result) == rows
        and {row.id: (row.shard, row.slot) for row in result} == expected
    )


@pytest.mark.parametrize(("shards", "virtual_nodes", "slack"), [(9, 4, 0), (2, 1, 0.1)])
def test_weighted_assignment_matches_reference_for_first_unit(
    spark, shards, virtual_nodes, slack
):
    weight_expr = "CASE id WHEN 0 THEN NULL WHEN 1 THEN double('nan') WHEN 2 THEN 900 ELSE id % 9 - 1.5 END AS weight"
    keys_df = spark.range(700, numPartitions=3).selectExpr(
        "id", "xxhash64(id) AS drawn", weight_expr
    )
    result = to_sorted_pandas(
        assign_shards(keys_df, "id", shards, slack, virtual_nodes, F.col("weight")),
        "shard",
        "slot",
    )
    result["units"] = result.weight.fillna(1).clip(lower=1).astype(int)
    unit_hashes = {
        (row.id, i): (row.drawn, i)
        for row in result.itertuples()
        for i in range(row.units)
    }
    capacities = shard_capacities(len(unit_hashes), shards, slack)
    assignments = reference_ring_assignment(
        unit_hashes, build_hash_ring(spark, shards, virtual_nodes).collect(), capacities
    )
    assert list(result.id) == sorted(range(700), key=lambda key: assignments[key, 0])
    assert list(result.shard) == [assignments[key, 0][0] for key in result.id]
    for shard, group in result.groupby("shard"):
        assert (
            list(group.slot) == list(range(len(group)))
            and group.units.iloc[:-1].sum() < capacities[shard]
        )


def test_weights_balance_bytes_across_shards(spark, shared_dir):
    docs_df = read_corpus_table(spark, shared_dir, "documents").select(
        "doc_id", F.octet_length("text").alias("bytes")
    )
    by_rows, by_bytes = (
        to_sorted_pandas(assign_shards(docs_df, "doc_id", 4, weight=weight), "doc_id")
        for weight in (None, F.col("bytes"))
    )
    assert (
        by_bytes.groupby("shard").bytes.sum().max()
        < by_rows.groupby("shard").bytes.sum().max()
    )
    assert (
        assign_shards(docs_df.limit(0), "doc_id", 4, weight=F.col("bytes")).collect()
        == []
    )


def test_adding_a_shard_reassigns_few_rows(spark):
    def get_shard_ids(num_shards, slack):
        return to_sorted_pandas(
            assign_shards(spark.range(100_000), "id", num_shards, slack), "id"
        ).shard

    assert (get_shard_ids(40, 0) != get_shard_ids(41, 0)).mean() < 3 / 41
    before = get_shard_ids(40, 1.0)
    after = get_shard_ids(41, 1.0)
    assert set(after[before != after]) == {40}


def test_handles_edge_case_rows_and_skewed_key(spark, tmp_path):
    texts_df = spark.createDataFrame(
        [(None, text) for text in [*EDGE_CASE_TEXTS, "long " * 200_000]],
        "key long, text string",
    )
    skewed_df = spark.range(3000).selectExpr(
        "if(id < 2000, 7, id) AS key", "'same' AS text"
    )
    conflicting_columns = {
        name: F.lit("own")
        for name in ["hash", "arc", "row", "position", "shard", "a.b"]
    }
    df = texts_df.union(skewed_df).withColumns(
        {**conflicting_columns, "tags": F.create_map(F.lit(1), F.lit(2))}
    )
    assigned_df = assign_shards(df, "key", 8)
    result = to_sorted_pandas(assigned_df.drop("tags"), "shard", "slot")
    assert_balanced(result, 8)
    assert len(result) == df.count() and (
        result[["hash", "arc", "row", "position", "a.b"]] == "own"
    ).all(axis=None)
    assert result.equals(
        to_sorted_pandas(
            assign_shards(df.repartition(5), "key", 8).drop("tags"), "shard", "slot"
        )
    )
    written_df = write_shards(assigned_df, str(tmp_path))
    assert len(list(tmp_path.glob("shard=*"))) == 8 and to_sorted_pandas(
        written_df, "shard", "slot"
    ).text.equals(result.text)


def test_handles_empty_input_and_rejects_invalid_ring_options(spark):
    assert assign_shards(spark.range(0), "id", 4).collect() == []
    for options in (
        {"shards": 0},
        {"shards": MAX_POINTS},
        {"shards": 2, "slack": -0.5},
    ):
        with pytest.raises(ValueError):
            assign_shards(spark.range(1), "id", **options)


def test_documents_are_sharded_without_python_udfs(spark, shared_dir):
    shards_df = document_shards(spark, shared_dir)
    result = to_sorted_pandas(shards_df, "doc_id")
    docs = stored(shared_dir, "documents").sort_values("doc_id")
    assert_balanced(result, 40)
    encoded = [text.encode() for text in docs.text.fillna("")]
    assert list(zip(result["size"], result.text_crc32)) == [
        (len(text) + 16, zlib.crc32(text)) for text in encoded
    ]
    assert set(result.law) == {"rows"} and result.grown_shard.isna().all()
    plan = shards_df._jdf.queryExecution().executedPlan().toString()
    assert not any(keyword in plan for keyword in ("Python", "Arrow", "Pandas"))
