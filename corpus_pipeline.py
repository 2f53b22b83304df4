"""Build training sequences from raw documents: quality filtering, exact and near deduplication, PII masking, packing.

Each stage takes the Spark session, the previous stage's output, and the input table directory. All stages except
the last preserve the input columns. See each stage's operator for how it handles nulls and duplicate rows.

Usage: spark-submit corpus_pipeline.py FOLDER_WITH_DOCUMENTS NEW_OUTPUT_FOLDER
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32

from stagewise.llm.exact_duplicates import drop_exact_duplicates
from stagewise.llm.near_duplicates import drop_near_duplicates
from stagewise.llm.packing import pack_documents
from stagewise.llm.pii import mask_personal_data
from stagewise.llm.quality import drop_low_quality
from stagewise.llm.queries import PACKING_END_ID, read_documents, word_encoder
from stagewise.session import get_spark
from stagewise.sources.scratch import stash


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule, including those with null or empty text."""
    return drop_low_quality(docs)


def exact_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents by text, ignoring ASCII case and keeping the largest id."""
    return drop_exact_duplicates(docs, keep="largest", ignore_case=True)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate cluster."""
    return drop_near_duplicates(docs)


def personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders and update ``n_chars`` if present. No documents are dropped."""
    return mask_personal_data(
        docs, length_column="n_chars" if "n_chars" in docs.columns else None
    )


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 4,096-token sequences and return the segments with their token ids and CRC32 checksums."""
    return pack_documents(docs, word_encoder(spark, PACKING_END_ID)).withColumn(
        "ids_crc32", crc32("ids")
    )


STAGES = [
    ("quality_rules", quality_rules),
    ("exact_dedup", exact_dedup),
    ("near_dedup", near_dedup),
    ("pii", personal_data),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result in the shared directory."""
    df = read_documents(spark, sf_dir)
    for _, stage in STAGES:
        df = stash(stage(spark, df, sf_dir))
    return df


def main() -> None:
    """Run the pipeline from the command line and write the sequence segments as Parquet."""
    parser = argparse.ArgumentParser(
        description="Filter, deduplicate, mask and pack a text corpus."
    )
    parser.add_argument("data", help="folder that holds documents.parquet")
    parser.add_argument(
        "out", help="new folder for the pieces of the training sequences"
    )
    args = parser.parse_args()
    run(get_spark(), args.data).write.parquet(args.out)


if __name__ == "__main__":
    main()
