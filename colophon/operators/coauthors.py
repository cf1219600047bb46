"""Co-authorship graph analysis, based on the full author lists of raw records."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from colophon.distributed.components import connected_components
from colophon.distributed.pagerank import pagerank
from colophon.distributed.pairs import count_pairs
from colophon.functions.keys import credited_author_ids


def count_coauthor_pairs(records: DataFrame) -> DataFrame:
    """Count the records shared by each pair of co-authors."""
    coauthored_records = records.filter(F.size("authors") > 1)
    pairs = count_pairs(coauthored_records, credited_author_ids(F.col("authors")))
    return pairs.toDF("author_a", "author_b", "record_count")


def coauthor_groups(records: DataFrame) -> DataFrame:
    """Assign each author to a connected component, identified by its smallest author id.

    Linking every author on a record to one of them gives the same components as linking all pairs.
    """
    author_lists = records.select(credited_author_ids(F.col("authors")).alias("team"))
    edges = author_lists.select(F.array_min("team"), F.explode("team")).distinct()
    return connected_components(edges).toDF("author_id", "group_id", "group_size")


def compute_coauthor_pagerank(records: DataFrame) -> DataFrame:
    """Compute PageRank for each author with a co-author, to within 1%. The mean score is 1."""
    edges = count_coauthor_pairs(records).select("author_a", "author_b")
    return pagerank(edges).toDF("author_id", "partner_count", "score")
