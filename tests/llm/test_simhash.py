"""Test SimHash fingerprints and near-duplicate groups against bitwise and all-pairs reference implementations."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable

import pytest
import xxhash
from pyspark.sql import functions as F

from prodrome.llm.components import connected_components, with_group_minimum
from prodrome.llm.hamming_tiles import find_hamming_links
from prodrome.llm.simhash import drop_near_duplicates, near_duplicate_groups
from prodrome.session import setting
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    to_multiset,
    generate_prose,
    table,
    with_clashing_columns,
    words_of,
)

NEAR_DUPLICATES = [(10 + n, generate_prose(3000, 9) + " more" * n) for n in range(4)]
ROWS = EDGE_CASE_ROWS + NEAR_DUPLICATES


def reference_fingerprint(text: str | None) -> int:
    words = words_of(text, lower=True)
    shingles = [
        words[start : start + 3] for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [
        xxhash.xxh64(" ".join(shingle).encode(), seed=42).intdigest()
        for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def find_near_pairs(values: Iterable[int], radius: int) -> list[tuple[int, int]]:
    return [
        (left, right)
        for left in values
        for right in values
        if ((left ^ right) % 2**64).bit_count() <= radius
    ]


def reference_connected_components(edges: Iterable[tuple[int, int]]) -> dict[int, int]:
    components: dict[int, set[int]] = {}
    for src, dst in edges:
        merged = components.get(src, {src}) | components.get(dst, {dst})
        components.update(dict.fromkeys(merged, merged))
    return {
        node: min(component)
        for node, component in components.items()
        if node != min(component)
    }


@pytest.fixture(scope="module")
def expected_groups() -> list[tuple[int | None, int, int, int | None]]:
    """Return (doc_id, fingerprint, group, minimum doc_id in the group) for each row."""
    fingerprints = [reference_fingerprint(text) for _, text in ROWS]
    roots = reference_connected_components(find_near_pairs(fingerprints, 2))
    rows = [
        (doc_id, value, roots.get(value, value))
        for (doc_id, _), value in zip(ROWS, fingerprints)
    ]
    with_ids = [(doc_id, group) for doc_id, _, group in rows if doc_id is not None]
    return [
        (
            *row,
            min(
                (doc_id for doc_id, group in with_ids if group == row[2]), default=None
            ),
        )
        for row in rows
    ]


def test_groups_match_reference_for_edge_cases_and_near_duplicates(
    spark, expected_groups
):
    documents = with_clashing_columns(
        table(spark, ROWS), "fingerprint", "identity", "serial"
    )
    expected = [
        (doc_id, f"{fingerprint:016x}", min_id)
        for doc_id, fingerprint, _, min_id in expected_groups
    ]
    assert to_multiset(near_duplicate_groups(documents)) == to_multiset(expected)
    assert len({fingerprint for _, fingerprint, min_id in expected if min_id == 10}) > 1


def test_deduplication_keeps_one_row_per_group_and_shuffles_text_once(
    spark, expected_groups, capsys
):
    documents = with_clashing_columns(table(spark, ROWS), "first", "_slice")
    deduplicated = drop_near_duplicates(documents)
    group_by_row = {row: group for row, (_, _, group, _) in zip(ROWS, expected_groups)}
    assert deduplicated.columns == documents.columns
    assert to_multiset(
        (group_by_row[row[:2]], row[0]) for row in deduplicated.collect()
    ) == to_multiset({row[2:] for row in expected_groups})
    deduplicated.select("text").explain("formatted")
    assert (
        len(re.findall(r"\) Exchange\nInput .*\btext#", capsys.readouterr().out)) == 1
    )


@pytest.mark.parametrize(("radius", "tile_size"), [(2, 2048), (2, 8), (3, 1), (0, 8)])
def test_tile_pruning_preserves_connected_components(spark, radius, tile_size):
    rng = random.Random(radius)
    values = {0, 1, 2**63, 2**64 - 1, 2**64 - 2}
    for _ in range(40):
        value = rng.getrandbits(64)
        for _ in range(rng.randrange(20)):
            value ^= sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 4)))
            values.add(value)
    signed = [value - 2**64 * (value >= 2**63) for value in values]

    links = find_hamming_links(
        table(spark, [(value,) for value in signed], "value long"), radius, tile_size
    ).collect()

    assert reference_connected_components(links) == reference_connected_components(
        find_near_pairs(signed, radius)
    )
    assert all(node > root for node, root in links)


def test_connected_components_on_chain_and_star_graphs(spark):
    chain = random.Random(0).sample(range(60), 60)
    edges = [
        *zip(chain, chain[1:]),
        *((500, leaf) for leaf in range(100, 140)),
        (901, 900),
        (901, 900),
    ]
    links = table(
        spark, [(max(edge), min(edge)) for edge in edges], "node long, root long"
    )
    assert to_multiset(connected_components(links)) == to_multiset(
        reference_connected_components(edges).items()
    )


def test_group_minimum_spreads_skewed_key_across_partitions(spark):
    skewed = spark.range(9000).selectExpr("id", "if(id % 3 = 0, -1, id) AS key")
    with setting(spark, "spark.sql.shuffle.partitions", 32), setting(
        spark, "spark.sql.adaptive.enabled", False
    ):
        result = with_group_minimum(skewed, "key", F.col("id"), "least").withColumn(
            "task", F.spark_partition_id()
        )
        result = result.toPandas()
    assert len(result) == 9000 and result.least.equals(result.key.clip(lower=0))
    assert result.task.value_counts().max() < 9000 / 8
