"""Queries that run each corpus operator with its standard settings and return an auditable report.

The input directory holds the Parquet tables ``documents``, ``pages``, ``embeddings``, ``benchmark`` and ``labels``.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from botsieve.functions.expressions import aliased_columns, with_columns
from botsieve.llm.bpe import BytePairTokenizer, round_trip
from botsieve.llm.decontamination import mark_contamination
from botsieve.llm.html_extraction import extract_main_text
from botsieve.llm.language import fit_language_model, identify_language
from botsieve.llm.licenses import scan_licenses
from botsieve.llm.permutation_index import PermutationIndex
from botsieve.llm.repeated_text import mark_repeats
from botsieve.llm.simhash import near_duplicate_groups
from botsieve.llm.url_filter import ALLOW, BLOCK, SiteRule, classify_urls, mine_rules
from botsieve.sources.files import join_path

SITE_RULES = (
    SiteRule(BLOCK, "net"),
    SiteRule(ALLOW, "example.net", "/en/"),
    SiteRule(BLOCK, "example.com", "/de/"),
    SiteRule(ALLOW, "org", "/fr/"),
)


def read_corpus_table(spark: SparkSession, corpus_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table from the corpus directory."""
    return spark.read.parquet(join_path(corpus_dir, f"{name}.parquet"))


def load_standard_tokenizer(tokenizer_dir: str | None = None) -> BytePairTokenizer:
    """Load the 49,408-token BPE tokenizer with end-of-word markers. The directory defaults to ``$TOKENIZER_DIR``."""
    return BytePairTokenizer.from_file(
        Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    )


def url_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Classify each page's URL as allowed or blocked, using site rules and rules mined from toxicity and quality labels."""
    pages = read_corpus_table(spark, sf_dir, "pages").select("page_id", "url")
    labels = read_corpus_table(spark, sf_dir, "labels").select(
        *aliased_columns(page_id="doc_id", blocked="toxic = 1 OR quality = 0")
    )
    classified = classify_urls(
        pages, SITE_RULES, mine_rules(pages.join(labels, "page_id"))
    )
    mined_rule_cols = aliased_columns(mined_rule="array_join(rule_tokens, ' ')")
    return classified.select(
        "page_id", "host", "path", "rule", "verdict", *mined_rule_cols, "confidence"
    )


def token_digests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token ids and decoded text."""
    documents = read_corpus_table(spark, sf_dir, "documents").select("doc_id", "text")
    digest_cols = aliased_columns(
        n_tokens="bigint(size(token_ids))",
        ids_sha256="sha2(array_join(CAST(token_ids AS array<string>), ' '), 256)",
        decoded_sha256="sha2(decoded, 256)",
    )
    return round_trip(documents, load_standard_tokenizer()).select(
        "doc_id", *digest_cols
    )


def main_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each page's main text and its length in code points."""
    pages = read_corpus_table(spark, sf_dir, "pages").select("page_id", "url", "html")
    return extract_main_text(pages).select(
        "page_id", "url", "text", *aliased_columns(n_chars="bigint(length(text))")
    )


def nearest_neighbours(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the ten approximate nearest neighbours of each embedding whose id is divisible by 100."""
    embeddings = read_corpus_table(spark, sf_dir, "embeddings")
    return PermutationIndex.build(embeddings).search(
        embeddings.filter("vec_id % 100 = 0")
    )


def benchmark_overlap(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report benchmark contamination per document: overlapping word count, matched items and longest match length."""
    documents = read_corpus_table(spark, sf_dir, "documents").select("doc_id", "text")
    marked = mark_contamination(
        documents, read_corpus_table(spark, sf_dir, "benchmark")
    )
    item_cols = aliased_columns(
        n_items="bigint(size(item_ids))",
        items_sha256="sha2(array_join(item_ids, ','), 256)",
    )
    longest_match_cols = aliased_columns(
        longest_match="coalesce(array_max(matches.length), 0L)"
    )
    return marked.select(
        "doc_id", "n_words", "n_hit", *item_cols, "contaminated", *longest_match_cols
    )


def repeated_bytes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report how many bytes of each document duplicate earlier text, with a digest of the deduplicated text."""
    documents = read_corpus_table(spark, sf_dir, "documents").select("doc_id", "text")
    metric_cols = aliased_columns(
        n_removed="n_bytes - length(kept)",
        n_spans="bigint(size(removed))",
        kept_sha256="sha2(kept, 256)",
    )
    return mark_repeats(documents).select("doc_id", "n_bytes", *metric_cols)


def simhash_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's hex-encoded SimHash and the minimum id in its near-duplicate group."""
    groups = near_duplicate_groups(read_corpus_table(spark, sf_dir, "documents"))
    return with_columns(groups, fingerprint="lower(lpad(hex(fingerprint), 16, '0'))")


def license_findings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report where each document mentions the MIT, Apache or GNU license, along with all matched license labels."""
    scanned = scan_licenses(
        read_corpus_table(spark, sf_dir, "documents").select("doc_id", "text")
    )
    summary_cols = aliased_columns(
        n_base="bigint(size(base))",
        first_word="array_min(base.start)",
        last_word="array_max(base.start)",
        base_labels="array_join(sort_array(array_distinct(base.label)), ',')",
        labels="array_join(labels, ',')",
    )
    with_base_matches = with_columns(
        scanned, base="filter(matches, found -> found.is_base)"
    )
    return with_base_matches.select("doc_id", "n_words", *summary_cols, "score")


def language_predictions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's language, holding out about 20% of documents from training to measure accuracy."""
    documents = read_corpus_table(spark, sf_dir, "documents").select(
        "doc_id", "text", "lang"
    )
    split_df = with_columns(documents, held_out="crc32(string(doc_id)) % 5 = 0")
    predictions = identify_language(
        split_df, fit_language_model(split_df.filter("NOT held_out"))
    )
    return predictions.select("doc_id", "held_out", "lang_pred", "score", "rejected")
