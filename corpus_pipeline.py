"""Five-stage pipeline that turns raw documents into token IDs using the :mod:`botsieve.llm` corpus operators.

Each stage takes the Spark session, the previous stage's output and the input table directory. All stages
but the last preserve the input schema, including extra columns. Empty input produces empty output.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from botsieve.functions.expressions import with_columns
from botsieve.llm.bpe import round_trip
from botsieve.llm.decontamination import drop_contaminated
from botsieve.llm.language import drop_unidentified, fit_language_model
from botsieve.llm.queries import read_corpus_table, load_standard_tokenizer
from botsieve.llm.repeated_text import remove_repeats
from botsieve.llm.simhash import drop_near_duplicates
from botsieve.session import build_session
from botsieve.sources.scratch import ScratchTable, scratch_scope


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a language identification model on the labelled documents and drop the documents it rejects.

    Null texts and texts with no letters are dropped. A null ``lang`` only excludes a document from training.
    """
    return drop_unidentified(docs, fit_language_model(docs))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate each SimHash group to one row with the lowest ID. Null texts and texts with no words form one group."""
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove duplicate substrings of at least 100 bytes, keeping the first occurrence, and recompute ``n_chars``.

    Documents left empty are dropped. Rows with a null text or a null ID pass through unchanged.
    """
    return with_columns(remove_repeats(docs), n_chars="bigint(length(text))")


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item. Null texts never match."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add or replace the ``token_ids``, ``decoded`` and ``n_tokens`` columns. A null text produces no tokens."""
    return with_columns(
        round_trip(docs, load_standard_tokenizer()), n_tokens="bigint(size(token_ids))"
    )


STAGES = [
    ("language_id", identify_languages),
    ("simhash_near_dedup", drop_near_copies),
    ("suffix_array_dedup", cut_repeated_passages),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each output in the shared checkpoint directory."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    previous_output = None
    for _, stage in STAGES:
        with scratch_scope() as scratch_tables:
            stage_output = ScratchTable(stage(spark, docs, sf_dir))
            scratch_tables.remove(stage_output)
        if previous_output:
            previous_output.discard()
        docs = stage_output.rows
        previous_output = stage_output
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Filter, deduplicate, decontaminate and tokenize a corpus."
    )
    parser.add_argument(
        "tables", help="the folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="a new folder for the tokenized documents")
    given = parser.parse_args()
    run(build_session(), given.tables).write.parquet(given.output)
