"""Detect near duplicates by the Hamming distance between 64-bit SimHash fingerprints (Charikar, 2002).

Fingerprints are deduplicated before comparison, so any number of exact duplicates is compared as a single value.
"""

from __future__ import annotations

from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from prodrome.llm.components import connected_components, with_group_minimum
from prodrome.llm.documents import temp_column_name
from prodrome.llm.hamming_tiles import find_hamming_links
from prodrome.llm.texts import to_python_list, apply_text_udf
from prodrome.storage import materialize, materialize_with_cleanup

SHINGLE_WORDS = 3
RADIUS = 2
TILE_SIZE = 2048

_SEED = 42


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> bytes:
    """Return the SimHash as little-endian bytes: the bits set in more than half of the shingles' XXH64 hashes.

    The text is split on ASCII whitespace with A-Z lowercased, and duplicate shingles are all counted. A text
    with fewer than ``shingle_words`` words forms one shingle, and a text with no words has fingerprint zero.
    """
    words = text.lower().split()
    shingles = zip(
        *(words[offset:] for offset in range(min(shingle_words, len(words))))
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(_SEED)), "<u8"
    )
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, 64)
        .sum(axis=0, dtype=np.uint32)
    )
    return np.packbits(bit_counts > len(hashes) // 2).tobytes()


def near_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    radius: int = RADIUS,
    tile_size: int = TILE_SIZE,
) -> DataFrame:
    """Return one row per document with ``doc_id``, a hexadecimal ``fingerprint`` and ``component_id``.

    Documents within Hamming distance ``radius`` are linked. ``component_id`` is the minimum ``doc_id`` in
    the connected component, and is null only if all its IDs are null. Null and empty texts have
    fingerprint zero, which is matched like any other fingerprint.
    """
    return _with_group_representative(
        documents, shingle_words, radius, tile_size
    ).select(
        "identity.doc_id",
        F.format_string("%016x", "fingerprint").alias("fingerprint"),
        F.col("first.doc_id").alias("component_id"),
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    radius: int = RADIUS,
    tile_size: int = TILE_SIZE,
) -> DataFrame:
    """Deduplicate each of the `near_duplicate_groups` to exactly one unchanged row with the minimum ``doc_id``.

    If that ID has several texts in the group, the smallest text hash breaks the tie.
    """
    join_key = temp_column_name()
    row_number_col = temp_column_name()
    grouped = _with_group_representative(documents, shingle_words, radius, tile_size)
    representatives = (
        grouped.filter("identity = first")
        .select(F.col("first").cast("string").alias(join_key))
        .distinct()
    )
    # Spark also applies this rank filter before the shuffle. A string join key lets the join reuse that shuffle.
    ranked = documents.withColumn(join_key, _document_key().cast("string")).withColumn(
        row_number_col,
        F.row_number().over(Window.partitionBy(join_key).orderBy(join_key)),
    )
    deduplicated = ranked.filter(F.col(row_number_col) == 1).join(
        representatives.hint("merge"), join_key, "left_semi"
    )
    return deduplicated.drop(join_key, row_number_col)


def _document_key() -> Column:
    """Build a key that distinguishes documents even with null or duplicate IDs. It sorts by ID, nulls last."""
    return F.struct(
        F.col("doc_id").isNull().alias("has_no_id"),
        "doc_id",
        F.xxhash64("text").alias("text_hash"),
    )


def _with_group_representative(
    documents: DataFrame, shingle_words: int, radius: int, tile_size: int
) -> DataFrame:
    """Return each document's ``identity`` and ``fingerprint``, with its group's minimum identity as ``first``."""
    find_members = partial(
        _assign_components, documents, shingle_words, radius, tile_size
    )
    members = materialize_with_cleanup(documents.sparkSession, find_members, "members")
    return with_group_minimum(members, "component", F.col("identity"), "first")


def _assign_components(
    documents: DataFrame, shingle_words: int, radius: int, tile_size: int
) -> DataFrame:
    """Return each document's ``identity``, ``fingerprint`` and ``component`` (its group's minimum fingerprint)."""

    def fingerprint_batch(texts: pa.Array) -> pa.Array:
        packed = b"".join(
            fingerprint(text, shingle_words)
            for text in to_python_list(texts.cast(pa.large_binary()))
        )
        return pa.array(np.frombuffer(packed, "<i8"))

    # A unique row ID lets identical rows get different salts.
    fingerprints = documents.select(
        _document_key().alias("identity"),
        apply_text_udf(documents.sparkSession, fingerprint_batch, "long").alias(
            "fingerprint"
        ),
    ).withColumn("serial", F.monotonically_increasing_id())
    fingerprints = materialize(fingerprints, "fingerprints")
    distinct_values = materialize(
        fingerprints.select(F.col("fingerprint").alias("value")).distinct(), "values"
    )
    roots = connected_components(
        materialize(find_hamming_links(distinct_values, radius, tile_size), "links")
    )

    # Default each document's root to its own fingerprint. Taking the minimum selects the component's root, if any.
    candidate_roots = fingerprints.withColumn("root", F.col("fingerprint")).unionByName(
        roots.withColumnRenamed("node", "fingerprint"), allowMissingColumns=True
    )
    assignments = with_group_minimum(
        candidate_roots, "fingerprint", F.col("root"), "component"
    )
    return assignments.filter(F.col("serial").isNotNull()).drop("root")
