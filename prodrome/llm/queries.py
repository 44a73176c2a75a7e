"""Run each corpus operator with default settings on a directory of ``documents``, ``labels`` and ``benchmark`` tables.

Operators that train a model exclude one fold of the documents and flag it as ``held_out``, so that
accuracy can be evaluated from the result. Long outputs are returned as digests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from prodrome.llm.decontamination import find_contamination
from prodrome.llm.documents import read_corpus_table, in_fold
from prodrome.llm.language import identify_language, train_language_model
from prodrome.llm.licences import scan_licences, train_licence_model
from prodrome.llm.lm_scoring import score_documents
from prodrome.llm.quality_classifier import score_quality, train_quality_model
from prodrome.llm.quality_rules import apply_rules
from prodrome.llm.sentence_pieces import encode_and_decode
from prodrome.llm.simhash import near_duplicate_groups
from prodrome.llm.token_counts import LengthHistogram
from prodrome.llm.token_store import TokenStore
from prodrome.operators.shaping import repartition_for_parallelism
from prodrome.storage import create_scratch_folder

END_OF_DOCUMENT = 2


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on three quarters of the corpus."""
    documents = _read_documents(spark, data_dir)
    held_out = in_fold(2, 4)
    predictions = identify_language(
        documents, train_language_model(documents.filter(~held_out))
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def sentencepiece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece token count and SHA-256 digests of its token IDs and decoded text."""
    return encode_and_decode(_read_documents(spark, data_dir)).select(
        "doc_id",
        "n_tokens",
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, benchmark match count, and closest match with its edit distance."""
    contamination = find_contamination(
        _read_documents(spark, data_dir),
        read_corpus_table(spark, data_dir, "benchmark"),
    )
    closest_match = F.get("matches", 0)
    return contamination.select(
        "doc_id",
        "contaminated",
        F.size("matches").alias("n_items"),
        closest_match["item_id"].alias("closest_item"),
        closest_match["edits"].alias("edits"),
    )


def token_store_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to a token store, read them back, and return each one's offset, length and checksum."""
    documents = read_corpus_table(spark, data_dir, "documents")
    store = TokenStore.write(
        documents, create_scratch_folder(spark, "tokens"), END_OF_DOCUMENT
    )
    return store.documents().select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a model trained on the labels of two thirds of the corpus."""
    documents = _read_documents(spark, data_dir)
    held_out = in_fold(1, 3)
    model = train_quality_model(
        documents, read_corpus_table(spark, data_dir, "labels").filter(~held_out)
    )
    return score_quality(documents, model).select(
        "doc_id", held_out.alias("held_out"), "score", "predicted"
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group."""
    return near_duplicate_groups(_read_documents(spark, data_dir))


def quality_rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's main text statistics, whether it passes the default rules, and any failed rules."""
    return apply_rules(read_corpus_table(spark, data_dir, "documents")).select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
            "base_failed",
            "kept",
        ),
        F.array_join("failed_rules", ",").alias("failed_rules"),
    )


def token_length_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per encoded length, with its quantile and the tokens retained at that context limit."""
    return LengthHistogram.of_documents(_read_documents(spark, data_dir)).table


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log probability under a trigram model trained on 90% of the corpus."""
    return score_documents(_read_documents(spark, data_dir), held_out=in_fold(0, 10))


def licence_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's most likely confirmed licence family, all confirmed families, and a findings summary."""
    return scan_licences(
        _read_documents(spark, data_dir), train_licence_model()
    ).select(
        "doc_id",
        "licence",
        F.array_join("families", ",").alias("families"),
        F.size("findings").alias("n_findings"),
        F.array_max("findings.probability").alias("probability"),
    )


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_for_parallelism(read_corpus_table(spark, data_dir, "documents"))
