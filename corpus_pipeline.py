"""Filter raw documents by quality and language, then deduplicate, decontaminate and tokenise them.

Each stage takes the Spark session, the previous stage's output and the corpus directory. All but
the last return a subset of their input rows with the same schema; an empty input gives an empty
result. The language stage drops null and empty texts, and deduplication drops duplicate rows.

    spark-submit --conf spark.checkpoint.dir=<shared folder> corpus_pipeline.py <corpus folder> <new output folder>
"""

from __future__ import annotations

import argparse
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from prodrome.llm.decontamination import drop_contaminated
from prodrome.llm.documents import read_corpus_table
from prodrome.llm.language import filter_by_language, train_language_model
from prodrome.llm.quality_classifier import filter_by_quality, train_quality_model
from prodrome.llm.sentence_pieces import encode_and_decode
from prodrome.llm.simhash import drop_near_duplicates
from prodrome.operators.shaping import repartition_for_parallelism
from prodrome.session import build_session
from prodrome.storage import materialize_with_cleanup


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a quality classifier trained on ``labels``. Keep all of them if there are no labels."""
    return filter_by_quality(
        docs, train_quality_model(docs, read_corpus_table(spark, sf_dir, "labels"))
    )


def filter_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that contain a letter and are in one of the ``lang`` languages with probability above 0.5."""
    return filter_by_language(docs, train_language_model(docs))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates, keeping the document with the lowest id in each group."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def tokenise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace ``text`` with its SentencePiece ``ids``, ``n_tokens`` and the ``decoded`` text."""
    return encode_and_decode(docs).drop("text")


STAGES = [
    ("quality_classifier", filter_quality),
    ("language_id", filter_language),
    ("simhash_near_dedup", deduplicate),
    ("benchmark_decontamination", decontaminate),
    ("sentencepiece", tokenise),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet in the shared checkpoint directory."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize_with_cleanup(
            spark,
            partial(stage, spark, repartition_for_parallelism(docs), sf_dir),
            name,
        )
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "corpus",
        help="folder with documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument("output", help="new folder for the tokenised documents")
    arguments = parser.parse_args()
    run(build_session("corpus pipeline"), arguments.corpus).write.parquet(
        arguments.output
    )
