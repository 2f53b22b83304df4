"""Column expressions and selection helpers shared by all corpus operators."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array_remove,
    coalesce,
    col,
    concat_ws,
    lit,
    make_valid_utf8,
    row_number,
    split,
    struct,
    xxhash64,
)

from stagewise.functions.columns import ColumnOrName

WHITE_SPACE = r"\x20\x09-\x0D"


def clean_text(name: str = "text") -> Column:
    """Convert a text column to valid UTF-8, replacing null with an empty string."""
    return make_valid_utf8(coalesce(col(name).cast("string"), lit("")))


def split_words(text: ColumnOrName) -> Column:
    """Split a text into words on ASCII whitespace."""
    return array_remove(split(text, f"[{WHITE_SPACE}]"), "")


def document_id() -> Column:
    """Cast ``doc_id`` to a 64-bit integer."""
    return col("doc_id").cast("long").alias("doc_id")


def text_hash() -> Column:
    """Hash the cleaned text, so that results can be joined back to rows with a duplicate or null ``doc_id``."""
    return xxhash64(clean_text()).alias("text_hash")


def select_texts(docs: DataFrame, *extra_columns: ColumnOrName) -> DataFrame:
    """Select ``doc_id``, the cleaned ``text`` and any ``extra_columns``."""
    return docs.select(document_id(), clean_text().alias("text"), *extra_columns)


def select_matching_rows(docs: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return one unmodified row of ``docs`` for each ``(doc_id, text_hash)`` pair that also appears in ``keys_df``.

    Ties between duplicates are broken by the other columns cast to a string, so retries are deterministic.
    Each task deduplicates its own rows before the shuffle, so a heavily duplicated row does not cause skew.
    """

    def build_join_key(*parts: ColumnOrName) -> Column:
        """Build one non-null string key, so that the join and the window share a shuffle and null ids still match."""
        return concat_ws("/", *parts).alias("row_key")

    keyed_df = docs.select(
        build_join_key(document_id(), text_hash()), struct("*").alias("row")
    )
    dedup_window = Window.partitionBy("row_key").orderBy(
        col("row").dropFields("text").cast("string")
    )
    deduplicated_df = keyed_df.withColumn(
        "copy", row_number().over(dedup_window)
    ).filter("copy = 1")
    return deduplicated_df.join(
        keys_df.select(build_join_key("doc_id", "text_hash")).distinct(), "row_key"
    ).select("row.*")
