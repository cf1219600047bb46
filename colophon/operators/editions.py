"""Group an author's editions and reprints into works, and detect near-duplicate titles."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from colophon.distributed.joins import join_lookup
from colophon.functions.text import folded
from colophon.sources.workspace import ensure_checkpointed

# Shorter titles often differ by one letter without being the same title.
MIN_TITLE_LENGTH = 10

# Windows span half a title, capped at this width to limit the cost of very long titles.
MAX_WINDOW = 64


def group_editions_into_works(books: DataFrame) -> DataFrame:
    """Return the edition count and year range per work, keyed by author and normalized title."""
    works = (
        books.dropna(subset=["author_id", "title"])
        .groupBy("author_id", folded(F.col("title")).alias("work_title"))
        .agg(
            F.count("*").alias("edition_count"),
            F.min("publish_year").alias("first_year"),
            F.max("publish_year").alias("last_year"),
        )
    )
    return works.filter(F.col("work_title") != "")


def find_near_duplicate_titles(
    books: DataFrame, min_length: int = MIN_TITLE_LENGTH
) -> DataFrame:
    """Return all pairs of lower-cased titles by the same author with an edit distance of 1.

    An edit inserts, deletes or substitutes one character. Blocking avoids an all-pairs comparison:

    1. Split each title into windows. Two titles one edit apart match everywhere outside one
       window, so drop windows whose surrounding text no other title shares. This prunes most.
    2. Generate every single-character deletion of the remaining windows. Titles that match after
       deleting the same position differ by a substitution. If a deletion matches another title's
       unmodified window, the titles differ by an insertion.

    The join therefore yields only the matching pairs, however many titles an author has.
    """
    titles = ensure_checkpointed(
        books.select("author_id", F.lower("title").alias("title"))
        .filter(F.col("author_id").isNotNull() & (F.length("title") >= min_length))
        .distinct()
    )
    windows = ensure_checkpointed(
        _filter_pairable_rows(_build_title_windows(titles), "outside")
    )
    variants = ensure_checkpointed(
        _filter_pairable_rows(_generate_deletion_variants(windows), "variant")
    )
    shorter_variants = variants.filter(~F.col("longer")).selectExpr(
        "author_id", "variant", "title AS one", "cut AS one_cut"
    )
    left_title, left_pos, right_title, right_pos = map(
        F.col, ("one", "one_cut", "title", "cut")
    )
    # The join only compares hashes, so verify the text. Unlike edit distance, this is linear time.
    is_match = (
        (left_title != right_title)
        & ((left_pos == 0) | (left_pos == right_pos))
        & (
            _delete_char_at(left_title, left_pos)
            == _delete_char_at(right_title, right_pos)
        )
    )
    return (
        shorter_variants.join(variants, ["author_id", "variant"])
        .filter(is_match)
        .select(
            "author_id",
            F.least(left_title, right_title).alias("title_a"),
            F.greatest(left_title, right_title).alias("title_b"),
        )
        .distinct()
    )


def _delete_char_at(text: Column, position: Column) -> Column:
    """Delete the character at the 1-based ``position``. Position 0 leaves the text unchanged."""
    return F.when(position == 0, text).otherwise(
        F.overlay(text, F.lit(""), position, F.lit(1))
    )


def _build_title_windows(titles: DataFrame) -> DataFrame:
    """Split each title into windows, with a hash of the surrounding text in ``outside``.

    ``before`` and ``after`` are the prefix and suffix lengths. Window boundaries follow the shorter
    title of a pair, so each title is split twice: at its own length, and as the ``longer`` title,
    whose window has one extra character.
    """
    length = F.col("length")
    prefix_len = F.col("before")
    suffix_len = F.col("after")
    width = F.least(F.ceil(length / 2).cast("int"), F.lit(MAX_WINDOW))
    prefix = F.left("title", prefix_len)
    suffix = F.right("title", suffix_len)
    blocking_key = F.xxhash64("author_id", length, prefix_len, prefix, suffix)
    return (
        titles.withColumn("longer", F.explode(F.array(F.lit(False), F.lit(True))))
        .withColumn("length", F.length("title") - F.col("longer").cast("int"))
        .filter(length > 0)
        .withColumn("before", F.explode(F.sequence(F.lit(0), length - 1, width)))
        .withColumn("after", F.greatest(length - prefix_len - width, F.lit(0)))
        .select(
            "author_id",
            "title",
            "longer",
            "before",
            "after",
            blocking_key.alias("outside"),
        )
    )


def _generate_deletion_variants(windows: DataFrame) -> DataFrame:
    """Hash each window with at most one character deleted. ``cut`` is its position in the title.

    A longer title's deletions are all hashed with position 0 so they match unmodified windows.
    Deleting any character of a repeated run then gives the same hash, so only the first is kept.
    """
    is_longer = F.col("longer")
    window_text = F.col("inside")
    position = F.col("position")
    width = F.length("title") - F.col("before") - F.col("after")
    is_repeat = F.substring(window_text, position, 1) == F.substring(
        window_text, position - 1, 1
    )
    variant = F.xxhash64(
        "outside",
        F.when(is_longer, 0).otherwise(position),
        _delete_char_at(window_text, position),
    )
    deleted_pos = F.when(position == 0, 0).otherwise(F.col("before") + position)
    return (
        windows.withColumn("inside", F.substring("title", F.col("before") + 1, width))
        .withColumn(
            "position",
            F.explode(F.sequence(is_longer.cast("int"), F.length(window_text))),
        )
        .filter(~(is_longer & (position > 1) & is_repeat))
        .select(
            "author_id",
            "title",
            "longer",
            deleted_pos.alias("cut"),
            variant.alias("variant"),
        )
    )


def _filter_pairable_rows(df: DataFrame, key: str) -> DataFrame:
    """Keep rows whose key occurs more than once, and not only in ``longer`` rows."""
    pairable_keys = (
        df.groupBy(key)
        .agg(F.count("*").alias("rows"), F.bool_and("longer").alias("all_longer"))
        .filter((F.col("rows") > 1) & ~F.col("all_longer"))
    )
    return join_lookup(df, pairable_keys.select(key), [key], "left_semi")
