"""Fuzzy matching of strings at edit distance 1, without pairwise comparison."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BLOCK = 64


def build_single_edit_edges(forms_df: DataFrame) -> DataFrame:
    """Build edges with the same connected components as linking all strings at Levenshtein distance 1.

    ``forms_df`` has an ``id`` and a distinct ASCII ``form`` per row. Each form is expanded into patterns by
    replacing a character with a wildcard or inserting one. Forms are one edit apart if and only if they
    share a pattern. A pattern matches at most one form per character of the alphabet plus one shorter form,
    and each match is linked to the one with the minimum ID rather than to all the others.

    Patterns are shuffled as 128-bit hashes. The text outside the wildcard's block is hashed once per block,
    so long forms are covered in full without being rescanned for every character.
    """
    blocks_df = (
        forms_df.selectExpr(
            "id", "binary(form) AS text", "explode(array(0, 1)) AS replaced"
        )
        .selectExpr(
            "*",
            f"explode(sequence(0, greatest(length(text) - replaced, 0), {BLOCK})) AS start",
        )
        .selectExpr(
            "id",
            "replaced",
            f"substr(text, start + 1, {BLOCK - 1} + replaced) AS block",
            f"""unhex(md5(substr(text, 1, start)) || md5(substr(text, start + {BLOCK} + replaced))) AS outside""",
        )
        .filter("length(block) >= replaced")
    )
    patterns_df = blocks_df.selectExpr(
        "*", "explode(sequence(0, length(block) - replaced)) AS at"
    ).selectExpr(
        "id",
        "unhex(md5(concat(outside, substr(block, 1, at), X'FF', substr(block, at + replaced + 1)))) AS pattern",
    )
    min_id = F.min("id").over(Window.partitionBy("pattern"))
    return patterns_df.select("id", min_id.alias("linked_id")).filter("id <> linked_id")
