"""Detect secrets by linking the parts of multipart credentials.

A username, host or high-entropy string is harmless alone and too common to report, but next to a
complementary part it can form a working credential. Texts are scanned once for such parts (see
``credential_parts``), and an interval join then finds the parts that corroborate each other.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, collect_set, concat, explode, expr

from roadflow.llm.credential_parts import PART_FIELDS, ROLES, find_parts
from roadflow.llm.spans import kind_rank, scan_texts, sort_spans


def find_secrets(docs: DataFrame, max_distance: int = 200) -> DataFrame:
    """Return each row's ``doc_id`` and detected ``spans``, sorted by start offset and then kind.

    Strong matches (``is_strong``) are always reported. A weak match needs a complementary part in
    the same scope within ``max_distance`` characters: an identifier or endpoint for a secret, and
    vice versa. Texts with no detections get an empty list. Parts are never linked across rows, even
    rows with the same id, so duplicate rows get the same spans.
    """
    if max_distance < 1:
        raise ValueError("reach must be positive")
    scanned = scan_texts(docs, find_parts, PART_FIELDS)
    parts = scanned.select("row_no", explode("found").alias("part"))
    by_row = _filter_corroborated_parts(parts, max_distance).groupBy("row_no")
    linked = by_row.agg(collect_set("part").alias("linked"))
    strong_parts = F.filter("found", lambda part: part["is_strong"])
    spans = coalesce(concat(strong_parts, "linked"), strong_parts)
    sorted_spans = sort_spans(
        spans, lambda span: [span["start"], kind_rank(list(ROLES), span)]
    )
    return scanned.join(linked, "row_no", "left").select(
        "doc_id", sorted_spans.alias("spans")
    )


def _filter_corroborated_parts(parts: DataFrame, max_distance: int) -> DataFrame:
    """Keep the weak parts that have a complementary part nearby.

    The interval join uses bins of ``max_distance`` characters. Each bin holds only a few parts, so
    even a text with a million keys is joined in linear time and distributed across all tasks.
    """

    def explode_bins(df: DataFrame, margin: int) -> DataFrame:
        bins = f"sequence((part.start - {margin}) div {max_distance}, (part.end + {margin}) div {max_distance})"
        return df.selectExpr("row_no", "part.scope", f"explode({bins}) AS bin", "part")

    weak_parts = explode_bins(parts.filter("NOT part.is_strong"), 0).alias("weak")
    join_condition = expr(
        f"""weak.row_no = other.row_no AND weak.scope = other.scope AND weak.bin = other.bin
        AND (weak.part.role = 'secret') != (other.part.role = 'secret')
        AND other.part.start - weak.part.end <= {max_distance}
        AND weak.part.start - other.part.end <= {max_distance}"""
    )
    return weak_parts.join(
        explode_bins(parts, max_distance).alias("other"), join_condition, "semi"
    )
