"""Check contamination matches against brute-force edit distances for all item-document pairs. All texts are synthetic."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from prodrome.llm.decontamination import (
    BenchmarkBlock,
    MatchSettings,
    drop_contaminated,
    find_contamination,
)
from prodrome.llm.edit_search import cgk_embedding, infix_distances
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    to_multiset,
    generate_prose,
    table,
    with_clashing_columns,
)

ITEMS_SCHEMA = "item_id long, text string"
QUESTION = (
    "Which of the seven keepers lit the northern lamp on the night that the ferry sank?"
)


def reference_edit_distance(item: list, text: list) -> int:
    costs = [0] * (len(text) + 1)
    for item_word in item:
        row = [costs[0] + 1]
        for i, text_word in enumerate(text):
            row.append(
                min(costs[i] + (item_word != text_word), costs[i + 1] + 1, row[-1] + 1)
            )
        costs = row
    return min(costs)


@settings(deadline=None)
@given(
    st.lists(st.integers(0, 2), min_size=1, max_size=8),
    st.lists(st.integers(0, 2), min_size=1, max_size=12),
)
def test_infix_distances_match_reference_edit_distance(item, region):
    assert infix_distances(
        np.array([item]), np.array([region])
    ) == reference_edit_distance(item, region)


def test_cgk_embeddings_realign_after_insertion():
    item = np.arange(1, 201)
    shifted = np.insert(item, 5, 999)[:200]
    seeds = (
        np.random.default_rng(0).integers(2**32, size=(400, 50), dtype=np.uint32) | 1
    )
    embeddings = cgk_embedding(np.array([item, shifted]), seeds)
    assert np.mean(item != shifted) > 0.9
    assert np.median(np.mean(embeddings[..., 0] != embeddings[..., 1], axis=0)) < 0.05


def test_fuzzy_matching_meets_target_recall_without_false_positives():
    rng = random.Random(0)

    def sample_words(n_words: int) -> list[str]:
        return [f"w{int(rng.paretovariate(0.3)) % 5000}" for _ in range(n_words)]

    items = [sample_words(length) for length in (3, 5, 10, 10, 16, 25, 62, 73)]
    texts = []
    for item in items * 40:
        edited = list(item)
        for _ in range(len(item) // 5 + rng.choice([-1, 0, 0, 0, 1])):
            position = rng.randrange(len(edited))
            edited[position : position + 1] = rng.choice(
                [[], sample_words(1), [*sample_words(1), edited[position]]]
            )
        texts.append(
            sample_words(rng.choice([0, 12]))
            + edited
            + sample_words(rng.choice([0, 12]))
        )
    block = BenchmarkBlock(
        pa.array(range(len(items))), pa.array(map(" ".join, items)), MatchSettings()
    )

    matches = block.matches(pa.array(map(" ".join, texts))).to_pylist()

    actual = {
        (doc_id, match["item_id"], match["edits"])
        for doc_id, doc_matches in enumerate(matches)
        for match in doc_matches
    }
    expected = {
        (doc_id, item_id, edits)
        for doc_id, text in enumerate(texts)
        for item_id, item in enumerate(items)
        if (edits := reference_edit_distance(item, text)) <= len(item) // 5
    }
    assert actual <= expected and len(actual) >= 0.99 * len(expected) > 200
    assert matches[:40] == [
        block.matches(pa.array([" ".join(text)]))[0].as_py() for text in texts[:40]
    ]


def test_long_item_matches_edited_copy_but_not_partial_copy():
    item = [f"w{word_id}" for word_id in random.Random(0).choices(range(500), k=3000)]
    edited = ["other" if i % 5 == 0 else word for i, word in enumerate(item)]
    block = BenchmarkBlock(pa.array([7]), pa.array([" ".join(item)]), MatchSettings())
    matches = block.matches(
        pa.array([f"{generate_prose(50, 1)} {' '.join(edited)}", " ".join(item[:2000])])
    )
    assert matches.to_pylist() == [[{"edits": 600, "item_id": 7}], []]


def test_handles_edge_case_documents_and_items_across_blocks(spark):
    items = [
        (1, QUESTION),
        (1, QUESTION),
        (2, QUESTION),
        (None, "渡し船が沈んだ夜"),
        (4, None),
        (5, ""),
        (6, "?!"),
    ]
    leaked_rows = [
        (20, f"{generate_prose(20_000, 7)}\n“{QUESTION.upper()}”"),
        (21, QUESTION.replace("seven", "nine").replace(" that", ",")),
        (None, "それは渡し船が沈んだ夜のこと"),
    ]
    partial_rows = [(22, QUESTION[:40]), (23, QUESTION[40:])]
    documents = with_clashing_columns(
        table(spark, EDGE_CASE_ROWS + leaked_rows + partial_rows),
        "matches",
        "contaminated",
    )
    benchmark = table(spark, items, ITEMS_SCHEMA)

    result_df = find_contamination(documents, benchmark, MatchSettings(block_bytes=80))

    clean = [(doc_id, False, ()) for doc_id, _ in EDGE_CASE_ROWS + partial_rows]
    contaminated = [
        (20, True, ((0, 1), (0, 2))),
        (21, True, ((2, 1), (2, 2))),
        (None, True, ((0, None),)),
    ]
    assert to_multiset(
        result_df.select("doc_id", "contaminated", "matches")
    ) == to_multiset(clean + contaminated)
    assert to_multiset(
        drop_contaminated(documents, benchmark).select("doc_id", "text")
    ) == to_multiset(EDGE_CASE_ROWS + partial_rows)
    assert drop_contaminated(documents, benchmark.limit(0)).count() == len(
        clean + contaminated
    )
