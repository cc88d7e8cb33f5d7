"""Build training batches from raw documents: language identification, deduplication, mixing and packing.

Each stage takes the session, the previous stage's output, and the data directory. All but the last return
the ``documents`` columns unchanged, with one row per id. Every stage drops rows with a null id, treats rows
with the same id as one document, ignores extra columns, processes text without truncation, and returns an
empty result for empty input.

Run it as ``spark-submit corpus_pipeline.py <data folder> <output folder>``.
"""

import argparse
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from ringup.llm.common.distributed import stage_to_parquet
from ringup.llm.common.tables import DOCUMENTS_SCHEMA, read
from ringup.llm.common.text import fold_case
from ringup.llm.dedup import drop_exact_duplicates
from ringup.llm.jaccard import drop_near_copies
from ringup.llm.language_id import LanguageIdentifier, keep_identified
from ringup.llm.mixing import filter_sampled_documents
from ringup.llm.packing import plan_batches
from ringup.llm.queries import PRETRAINING_RECIPE
from ringup.schemas import conform
from ringup.session import build_session

# Use one epoch to avoid repeating deduplicated data. Drop 20% of the tokens to rebalance the mix.
SINGLE_EPOCH_RECIPE = replace(PRETRAINING_RECIPE, corpus_share=0.8, max_epochs=1)


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text is null, has no letters, or has no language with a probability of at least 0.5.

    The model is trained on documents with a language label. Without labels, no language can be identified.
    """
    docs = conform(docs, DOCUMENTS_SCHEMA, "documents")
    return keep_identified(docs, LanguageIdentifier.fit(docs))


def remove_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, ignoring ASCII case and keeping the lowest id. Null text is treated as empty."""
    return drop_exact_duplicates(
        conform(docs, DOCUMENTS_SCHEMA, "documents"), fold_case
    )


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest id per near-duplicate cluster (Jaccard similarity of at least 0.75 on five-word shingles).

    Documents with no words are always kept.
    """
    return drop_near_copies(conform(docs, DOCUMENTS_SCHEMA, "documents"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample documents by the recipe, dropping those with no words. A null language or source is ``unknown``."""
    return filter_sampled_documents(
        conform(docs, DOCUMENTS_SCHEMA, "documents"), SINGLE_EPOCH_RECIPE
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document's sequences to batch rows. Documents with no words produce no sequences."""
    return plan_batches(docs)


STAGES = [
    ("language_id", identify_language),
    ("exact_dedup", remove_copies),
    ("jaccard_join", remove_near_copies),
    ("source_mix", mix),
    ("length_batches", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, materializing each result as Parquet."""
    docs = read(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = stage_to_parquet(stage(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn raw documents into training batches."
    )
    parser.add_argument("data", help="the folder that holds documents.parquet")
    parser.add_argument("output", help="a new folder for the batch plan")
    arguments = parser.parse_args()
    run(build_session(), arguments.data).write.parquet(arguments.output)
