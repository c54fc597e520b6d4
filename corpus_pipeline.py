"""Pipeline that turns raw documents into a tokenized training mix.

Each stage takes the SparkSession, the previous stage's output, and the corpus directory. All but the last
return the `documents` schema, with `n_chars` matching the text length. Every stage processes the full text,
passes through extra columns of any name (including their nulls), and returns empty output for empty input.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py CORPUS_FOLDER OUTPUT_FOLDER
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantflow.llm import bpe, mixing, pii, quality, simhash
from plantflow.llm.columns import pack_row, unpack_row
from plantflow.llm.queries import MIXTURE, get_pseudonym_key, read_table
from plantflow.session import build_session
from plantflow.storage.scratch import materialize


def clean_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out lines and documents that fail the quality rules.

    Null and empty texts are dropped as too short. Duplicate rows are all kept or all dropped.
    """
    return _recompute_n_chars(quality.clean_documents(docs))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest ID in each group of near-duplicates.

    Null IDs sort last, identical rows are deduplicated, and null and empty texts form one group.
    """
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def pseudonymize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with format-preserving pseudonyms. No rows are dropped, and null text stays null."""
    pseudonymized_df = pii.pseudonymize(
        pack_row(docs, text=F.col("text")), get_pseudonym_key(spark)
    )
    return _recompute_n_chars(unpack_row(pseudonymized_df, "text"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample documents so that each source approximates its mixture target.

    A null source is treated as a separate source, texts with no words are dropped, and duplicate rows
    get the same number of copies.
    """
    return mixing.mix(docs, MIXTURE)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace `text` with `token_ids` and `n_tokens`, overwriting any existing columns with those names.

    Null and empty texts produce no token IDs. Duplicate rows are preserved.
    """
    return (
        bpe.encode(docs)
        .drop("text")
        .withColumn("n_tokens", F.size("token_ids").cast("long"))
    )


STAGES = [
    ("quality_rules", clean_lines),
    ("simhash_near_dedup", drop_near_duplicates),
    ("pii_pseudonyms", pseudonymize),
    ("source_mixing", mix_sources),
    ("bpe_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing intermediate results to shared scratch storage."""
    (_, first_stage), *remaining_stages = STAGES
    docs = first_stage(spark, read_table(spark, sf_dir), sf_dir)
    for _, stage in remaining_stages:
        docs = stage(spark, materialize(docs), sf_dir)
    return docs


def main(argv: list[str] | None = None) -> None:
    """Turn a folder's documents.parquet into a tokenized training mix."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument("corpus", help="the folder that holds documents.parquet")
    parser.add_argument("output", help="a new folder for the result")
    arguments = parser.parse_args(argv)
    run(build_session(), arguments.corpus).write.parquet(arguments.output)


def _recompute_n_chars(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", F.length("text").cast("long"))


if __name__ == "__main__":
    main()
