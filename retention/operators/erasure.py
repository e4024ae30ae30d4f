"""Finding rows that mention erased ids, including inside raw text."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Ids in the feeds are UUID text; raw lines are scanned for such tokens.
UUID_PATTERN = "[0-9A-Fa-f]{8}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{12}"


def mention_keys(lines: DataFrame, text: str, key: list[str], ids: DataFrame,
                 id_col: str = "id", pattern: str = UUID_PATTERN) -> DataFrame:
    """Distinct ``key`` values of the rows of ``lines`` whose ``text`` contains any of ``ids``.

    Every token of ``pattern`` shape is pulled out of the text and
    equi-joined with the ids, which scales like any shuffle join.  For ids of
    another shape, the parts of the text of each of their lengths are joined
    with them in the same way; an empty id is mentioned nowhere.
    """
    is_regular = F.col(id_col).rlike(f"^{pattern}$")
    regular = ids.filter(is_regular).select(F.col(id_col).alias("_token")).distinct()
    tokens = lines.select(*key, F.explode(F.regexp_extract_all(F.col(text), F.lit(f"({pattern})"), 1)).alias("_token"))
    hit_keys = tokens.join(regular, "_token", "left_semi").select(*key)

    irregular = ids.filter(~is_regular & (F.length(id_col) > 0)).select(F.col(id_col).alias("_token")).distinct()
    size = F.length(F.col(text))
    for (length,) in irregular.select(F.length("_token")).distinct().collect():
        starts = F.sequence(F.lit(1), size - length + 1)
        parts = lines.filter(size >= length).select(
            *key, F.explode(F.array_distinct(F.transform(starts, lambda i: F.substring(text, i, F.lit(length))))).alias("_token")
        )
        hit_keys = hit_keys.unionByName(parts.join(irregular, "_token", "left_semi").select(*key))
    return hit_keys.distinct()


def lines_mentioning(lines: DataFrame, text: str, key: list[str], ids: DataFrame,
                     id_col: str = "id", pattern: str = UUID_PATTERN) -> DataFrame:
    """Rows of ``lines`` whose ``text`` contains any of ``ids`` (repeats kept)."""
    return lines.join(mention_keys(lines, text, key, ids, id_col, pattern), key, "left_semi")
