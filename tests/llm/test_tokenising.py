"""Test tokenisers against reference libraries, token store round trips, and token counts against direct sums."""

from __future__ import annotations

import os
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from prodrome import InputError
from prodrome.llm import sentence_pieces, vocabularies
from prodrome.llm.grammar import Grammar
from prodrome.llm.merges import MergeRules, merge_pieces
from prodrome.llm.sentence_pieces import PieceCodec, encode_and_decode
from prodrome.llm.texts import TokenizedTexts, text_blocks
from prodrome.llm.token_counts import LengthHistogram
from prodrome.llm.token_store import TokenStore
from prodrome.llm.vocabularies import ByteBpe
from prodrome.session import setting
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    to_multiset,
    generate_prose,
    table,
    edge_case_text_strategy,
    with_clashing_columns,
    words_of,
)


@pytest.fixture(scope="module")
def codec() -> PieceCodec:
    return PieceCodec()


@pytest.fixture(scope="module")
def byte_bpe() -> ByteBpe:
    return ByteBpe()


@settings(deadline=None)
@given(st.lists(edge_case_text_strategy, max_size=6))
def test_word_splitting_respects_text_boundaries(texts):
    words = TokenizedTexts.split(pa.array(["skipped", *texts])[1:])
    decoded = [word.decode() for word in words.vocabulary.take(words.ids).to_pylist()]
    assert [
        decoded[start:stop] for start, stop in zip(words.offsets, words.offsets[1:])
    ] == list(map(words_of, texts))


def test_text_blocks_are_size_bounded_and_preserve_row_order():
    texts = ["a" * size for size in (10, 500, 0, 30, 30, 30, 30, 5)]
    batches = [
        pa.record_batch({"text": pa.array(chunk, pa.string())})
        for chunk in (texts[:3], [], texts[3:])
    ]
    blocks = [block["text"].to_pylist() for block in text_blocks(batches, 120)]
    assert [list(map(len, block)) for block in blocks] == [
        [10],
        [500],
        [0, 30, 30],
        [30, 30, 5],
    ]


@settings(deadline=None, max_examples=300)
@given(st.lists(edge_case_text_strategy, min_size=1, max_size=5))
def test_per_word_encoding_matches_full_text_encoding(
    byte_bpe, codec, byte_tokenizer, piece_library, texts
):
    expected = [
        byte_tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]
    assert byte_bpe.encode(pa.array(texts)).to_pylist() == expected
    assert codec.encode(pa.array(texts)).to_pylist() == [
        piece_library.encode(text) for text in texts
    ]


def test_cache_eviction_does_not_change_token_ids(
    byte_bpe, byte_tokenizer, monkeypatch
):
    monkeypatch.setattr(vocabularies, "_CACHE_BYTES", 300)
    for text in (generate_prose(30, seed) for seed in range(4)):
        assert byte_bpe.encode(pa.array([text])).to_pylist() == [
            byte_tokenizer.encode(text).ids
        ]


def test_cache_retains_recent_words_within_byte_limit(monkeypatch):
    monkeypatch.setattr(vocabularies, "_CACHE_BYTES", 2000)
    encoder, cache_misses = ByteBpe(), []
    encode_words = encoder.encode_words
    monkeypatch.setattr(
        encoder,
        "encode_words",
        lambda words: cache_misses.extend(words.to_pylist()) or encode_words(words),
    )
    for letter in "abcdea":
        encoder.encode(pa.array([f"river, {letter * 400}."]))
    assert (
        cache_misses.count(b"river") == 1 and cache_misses.count(b" " + b"a" * 400) == 2
    )


def test_added_tokens_are_not_split(byte_tokenizer, tmp_path):
    extended = Tokenizer.from_str(byte_tokenizer.to_str())
    extended.add_tokens(["e.g."])
    extended.save(str(tmp_path / "extended.json"))
    text = "bread, e.g. rye. it's, isn't.'s a?!b"
    encoded = ByteBpe(str(tmp_path / "extended.json")).encode(pa.array([text]))
    assert encoded.to_pylist() == [extended.encode(text).ids]


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(InputError, match="byte-level"):
        ByteBpe(str(Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")))


class TestSentencePieces:
    def test_merges_lowest_cost_pair_first_with_leftmost_tiebreak(self):
        assert merge_pieces("abc", {"ab": 2, "bc": 1}) == ["a", "bc"]
        assert merge_pieces("aaa", {"aa": 1}) == ["aa", "a"]
        assert merge_pieces("abcd", {"ab": 1, "bc": 2, "cd": 3, "abcd": 4}) == ["abcd"]

    @settings(deadline=None, max_examples=300)
    @given(
        st.dictionaries(
            st.text("ab\0😀", min_size=1, max_size=4), st.integers(0, 3), max_size=40
        ),
        st.lists(
            st.tuples(
                st.text("ab\0😀é", max_size=17), st.sampled_from([1, 1, 2, 8, 16])
            ),
            max_size=8,
        ),
    )
    def test_batched_merges_match_per_word_merges(self, costs, word_repeats):
        words = [word * n_repeats for word, n_repeats in word_repeats]
        merged = MergeRules(costs).apply(pa.array(words, pa.large_binary()))
        symbols = [
            symbol.decode() for symbol in merged.vocabulary.take(merged.ids).to_pylist()
        ]
        symbols_by_word = [
            symbols[start:stop]
            for start, stop in zip(merged.offsets, merged.offsets[1:])
        ]
        assert symbols_by_word == [merge_pieces(word, costs) for word in words]

    def test_encoding_matches_reference_across_word_lengths(self, codec, piece_library):
        unspaced = generate_prose(100, 7).replace(" ", "")
        texts = [
            text[:length]
            for text in (unspaced, " " * 200, "=" * 200, "漢字" * 100)
            for length in range(200)
        ]
        assert codec.encode(pa.array(texts)).to_pylist() == list(
            map(piece_library.encode, texts)
        )

    @settings(deadline=None, max_examples=300)
    @given(
        st.lists(
            st.lists(st.integers(0, 300) | st.integers(0, 31_999), max_size=8),
            min_size=1,
            max_size=4,
        )
    )
    @example([[197, 1, 131], [], [1, 2], [197, 131]])
    def test_decoding_arbitrary_ids_matches_reference(
        self, codec, piece_library, id_lists
    ):
        decoded = codec.decode(pa.array(id_lists, pa.list_(pa.int32())))
        assert decoded.to_pylist() == [piece_library.decode(ids) for ids in id_lists]

    def test_edge_case_rows_match_reference(self, odd_documents, piece_library):
        round_tripped = encode_and_decode(
            with_clashing_columns(odd_documents, "ids", "decoded")
        )
        encoded = [
            (doc_id, piece_library.encode(text or ""))
            for doc_id, text in EDGE_CASE_ROWS
        ]
        expected = to_multiset(
            (doc_id, ids, len(ids), piece_library.decode(ids))
            for doc_id, ids in encoded
        )
        for result in (round_tripped, sentence_pieces.decode(round_tripped)):
            assert (
                to_multiset(result.select("doc_id", "ids", "n_tokens", "decoded"))
                == expected
            )

    def test_round_trip_check_raises_on_encoding_mismatch(self, monkeypatch):
        monkeypatch.setattr(sentence_pieces, "MergeRules", lambda _: MergeRules({}))
        with pytest.raises(RuntimeError, match="differs"):
            PieceCodec().round_trip(pa.array(["the river"]), check=True)

    @pytest.mark.parametrize("texts", [[""], ["", ""], ["", "a"], ["a"]])
    def test_round_trip_check_accepts_single_and_empty_texts(self, codec, texts):
        assert (
            codec.round_trip(pa.array(texts), check=True).field("decoded").to_pylist()
            == texts
        )

    def test_round_trip_check_raises_on_decoding_mismatch(self, codec, monkeypatch):
        monkeypatch.setattr(codec, "decode", lambda _: pa.array(["the stone"]))
        with pytest.raises(RuntimeError, match="differs"):
            codec.round_trip(pa.array(["the river"]), check=True)

    def test_malformed_utf8_is_read_with_replacement_characters(self, spark):
        corrupted = spark.sql("SELECT 1L AS doc_id, string(X'61FF62') AS text")
        assert encode_and_decode(corrupted).select("decoded").first()[0] == "a�b"


class TestGrammar:
    @settings(deadline=None, max_examples=300)
    @given(
        st.lists(st.sampled_from([0, 0, 0, 1, 2, 70_000]), max_size=200),
        st.integers(0, 220),
        st.integers(0, 220),
    )
    def test_round_trips_full_sequence_and_slices(self, ids, start, stop):
        grammar = Grammar.from_bytes(Grammar.of(np.array(ids * 2, int)).to_bytes())
        assert grammar.expand().tolist() == ids * 2
        assert grammar.expand(start, stop).tolist() == (ids * 2)[start:stop]

    def test_repeated_tokens_produce_nested_rules(self):
        grammar = Grammar.of(np.full(1024, 7))
        assert len(grammar.sequence) == 4
        assert grammar.lengths.tolist() == [2, 4, 8, 16, 32, 64, 128, 256]

    def test_prefers_more_frequent_overlapping_pair(self):
        grammar = Grammar.of(
            np.array([[1, 2, 3, 10 + n, 2, 3, 20 + n] for n in range(5)]).ravel()
        )
        assert (grammar.left[0], grammar.right[0]) == (2, 3)

    @pytest.mark.parametrize(("n_uses", "rules"), [(3, []), (4, [(1, 2)])])
    def test_creates_rule_when_rare_pair_reaches_frequency_threshold(
        self, n_uses, rules
    ):
        segments = np.array_split(np.arange(10, 20_000), n_uses)
        grammar = Grammar.of(np.concatenate([[1, 2, *segment] for segment in segments]))
        assert list(zip(grammar.left, grammar.right)) == rules

    def test_rejects_truncated_bytes(self):
        with pytest.raises(ValueError, match="whole grammar"):
            Grammar.from_bytes(Grammar.of(np.arange(10)).to_bytes()[:-1])


def test_token_store_round_trips_documents_and_token_ranges(
    spark, odd_documents, byte_tokenizer, tmp_path
):
    documents = with_clashing_columns(odd_documents, "source", "text_hash", "start")
    with setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", False):
        store = TokenStore.write(documents, str(tmp_path), end_id=2, shard_bytes=200)
    stored = sorted(store.documents().collect(), key=lambda row: row["start"])

    ids = [np.frombuffer(row["ids"], "<u4").tolist() for row in stored]
    expected = [
        (doc_id, [*byte_tokenizer.encode(text or "").ids, 2])
        for doc_id, text in EDGE_CASE_ROWS
    ]
    doc_ids = [row["doc_id"] for row in stored]
    assert to_multiset(zip(doc_ids, ids)) == to_multiset(expected)
    assert doc_ids == [None, None, *sorted(doc_ids[2:])]
    assert [row["n_tokens"] for row in stored] == list(map(len, ids))
    assert [row["start"] for row in stored] == np.cumsum(
        [0, *map(len, ids[:-1])]
    ).tolist()

    stream = np.concatenate(ids)
    for start, stop in [(500, 520), (len(stream) - 900, len(stream) + 5), (7, 7)]:
        range_bytes = b"".join(
            chunk for _, chunk in sorted(store.stretch(start, stop).collect())
        )
        assert np.frombuffer(range_bytes, "<u4").tolist() == stream[start:stop].tolist()
    with pytest.raises(Exception, match="already exists"):
        TokenStore.write(documents, str(tmp_path), end_id=2)


def test_histogram_statistics_match_raw_lengths(odd_documents, byte_tokenizer):
    lengths = np.array(
        [len(byte_tokenizer.encode(text or "")) for _, text in EDGE_CASE_ROWS]
    )
    histogram = LengthHistogram.of_documents(
        with_clashing_columns(odd_documents, "n_tokens", "band")
    )

    def build_expected_row(length: int) -> tuple:
        tail_lengths = lengths[lengths >= length]
        sums = (len(tail_lengths), tail_lengths.sum(), len(lengths), lengths.sum())
        return (
            length,
            (lengths == length).sum(),
            *sums,
            np.mean(lengths <= length),
            np.minimum(lengths, length).sum(),
        )

    assert to_multiset(histogram.table) == to_multiset(
        map(build_expected_row, set(lengths))
    )
    limits = [0, 1, 2, 100, 256, 4096, int(lengths.max()), 10**9]
    probabilities = [0.0, 0.25, 0.5, 0.99, 1.0]
    totals = [
        (limit, np.minimum(lengths, limit).sum(), (lengths > limit).sum())
        for limit in limits
    ]
    assert to_multiset(histogram.truncated_totals(limits)) == to_multiset(totals)
    assert to_multiset(histogram.quantiles(probabilities)) == to_multiset(
        zip(probabilities, np.quantile(lengths, probabilities, method="inverted_cdf"))
    )


def test_null_lengths_count_as_zero(spark):
    histogram = LengthHistogram.of_lengths(
        table(spark, [(None,), (0,), (3,)], "n_tokens long")
    )
    assert to_multiset(
        histogram.table.select("n_tokens", "n_documents")
    ) == to_multiset([(0, 2), (3, 1)])
