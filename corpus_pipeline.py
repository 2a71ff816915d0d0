"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage consumes the full output of the previous one. All but the last preserve the input
schema, including extra columns, and every stage returns an empty DataFrame for empty input.

    spark-submit corpus_pipeline.py FOLDER_OF_TABLES NEW_OUTPUT_FOLDER
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from notesift.llm import recipe
from notesift.llm.corpus import read_documents
from notesift.llm.mixing import mix_documents
from notesift.llm.near_duplicates import drop_near_duplicates
from notesift.llm.privacy import sanitise_documents
from notesift.llm.quality import drop_low_quality
from notesift.session import build_session
from notesift.sources.workspace import materialize


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop short, repetitive and null texts, and those rejected by a model trained on `labels`.

    Long texts are scored in full. The score threshold is inclusive, and duplicate rows are kept.
    """
    return drop_low_quality(docs, recipe.fit_quality_model(docs, sf_dir))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row per near-duplicate cluster: the smallest id, nulls last, ties broken by hash.

    Full texts are compared. Duplicate rows form one cluster, as do all null and empty texts.
    """
    return drop_near_duplicates(docs, recipe.SHINGLE_WORDS, recipe.MAX_HAMMING_DISTANCE)


def sanitise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact PII and the terms that reveal it, throughout texts of any length.

    No rows are dropped. Null and empty texts are unchanged, and duplicates are redacted identically.
    """
    return sanitise_documents(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample documents so each source, including null, gets its target word share.

    Rows without words are dropped. Duplicate rows count separately, and one copy per source may be
    truncated.
    """
    return mix_documents(
        docs, recipe.source_weights(docs), max_epochs=recipe.MAX_EPOCHS
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ids, sequence and offset in that sequence.

    A long text yields several chunks, and a null or empty one yields only the end token id. Each
    duplicate of a document is packed separately. `doc_id` is the only input column retained.
    """
    return recipe.pack(recipe.tokenize_documents(docs))


STAGES = [
    ("quality", filter_quality),
    ("near_dedup", deduplicate),
    ("pii", sanitise),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each result as Parquet in the shared folder."""
    docs = read_documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn raw documents into training sequences."
    )
    parser.add_argument(
        "inputs", help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="a new folder for the packed pieces as Parquet")
    given = parser.parse_args()
    run(build_session(), given.inputs).write.parquet(given.output)
