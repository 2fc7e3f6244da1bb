"""Corpus pipeline: quality filtering, exact and near deduplication, source mixing, tokenization.

Each stage takes the Spark session, the previous stage's output and the corpus directory. All but
the last preserve the input columns, including extra ones. Every stage handles nulls in any column,
texts of any length and duplicate rows, and returns an empty result for empty input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bazaarlens import cli
from bazaarlens.llm.bpe import encode_documents, load_vocabulary
from bazaarlens.llm.corpus import read_corpus_table, token_digests
from bazaarlens.llm.exact_dedup import drop_exact_duplicates
from bazaarlens.llm.mixing import cyclic_weights, mix_sources
from bazaarlens.llm.near_dedup import SimilarityConfig, drop_near_duplicates
from bazaarlens.llm.quality_rules import drop_low_quality
from bazaarlens.runtime.scratch import materialize, temporary_tables


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts that are null, under ten words, repetitive, or outliers in language and source."""
    return drop_low_quality(docs)


def remove_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, keeping the largest id. Null and empty texts are treated as equal."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id per near-duplicate cluster (similarity 0.8) and all wordless texts."""
    return drop_near_duplicates(docs, SimilarityConfig(similarity=0.8, shingle_words=5))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample sources to cyclic weights of 1, 2 and 3. Each row appears zero to three times."""
    return mix_sources(docs, cyclic_weights(docs))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's token ids, token count and digests. Null text yields no tokens."""
    encoded_df = encode_documents(docs, load_vocabulary(), decoded=True)
    return encoded_df.select("doc_id", *token_digests(), "ids")


STAGES = [
    ("quality_rules", filter_quality),
    ("exact_dedup", remove_copies),
    ("near_dedup", remove_near_copies),
    ("source_mix", mix),
    ("bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result as Parquet."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    *cleaning_stages, (last_name, last_stage) = STAGES
    with temporary_tables(spark, "corpus-stages") as write_temp_table:
        for _, stage in cleaning_stages:
            docs = write_temp_table(stage(spark, docs, sf_dir))
        return materialize(last_stage(spark, docs, sf_dir), last_name)


if __name__ == "__main__":
    cli.main(offered={"run": run})
