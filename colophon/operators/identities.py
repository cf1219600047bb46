"""Entity resolution for authors: find the ids that refer to the same person.

Each id has *features* (the ``trace`` column): its names, its titles, and each of these combined
with a co-author or publisher. A shared feature adds its strength to a pair's score, divided by the
number of other ids that have it, so a rare title counts for far more than "Poems". Two ids are
linked once their score reaches 1. Linked ids resolve to one person, as do ids that differ only in
their key prefix. A component with two surnames or a pair of co-authors is a conflict and is split
at its weakest links. Matching does not depend on how ids are spelt or ordered.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from colophon.distributed.components import connected_components
from colophon.distributed.joins import join_lookup
from colophon.functions.keys import (
    credited_author_ids,
    extract_keys,
    main_author_id,
    strip_key_prefix,
)
from colophon.functions.names import tokenize_name, short_name, surname
from colophon.functions.rules import book_rules
from colophon.functions.text import folded, words
from colophon.functions.values import evaluate_once
from colophon.operators.authors import get_latest_author_names, filter_author_records
from colophon.operators.cleansing import passes_all, with_publish_year
from colophon.sources.workspace import ensure_checkpointed

MIN_LINK_SCORE = 1.0

# A feature's weight when exactly two ids share it. Short titles often match by chance.
TITLE_STRENGTH_BY_WORDS = (0.25, 0.5, 1.0)
SHORT_NAME_STRENGTH = 0.75
FULL_NAME_STRENGTH = 0.25
COAUTHOR_STRENGTH = 0.5
PUBLISHER_STRENGTH = 0.25

# Links below this multiple of a conflicting component's lowest score are dropped together.
WEAK_LINK_RATIO = 1.5

_NO_CONTEXT = "alone"
_SCORE_DECIMALS = 6


def merge_split_authors(records: DataFrame, books: DataFrame) -> DataFrame:
    """Map each author id to a canonical person id, with book counts for both.

    The canonical id is whichever of the person's ``id_count`` ids has the most books. Counts cover
    the stored rows plus the records that pass load validation, attributed to their main author.
    """
    appearances = ensure_checkpointed(_build_appearances(records, books))
    coauthors = _get_coauthor_pairs(appearances)
    surnames = _get_surnames(records)
    links = _drop_conflicting_links(
        _score_candidate_pairs(records, appearances), coauthors, surnames
    )
    components = _build_consistent_components(links, coauthors, surnames)
    authors = _count_books(records, books).withColumn(
        "author", _strip_id_prefix(F.col("author_id"))
    )
    authors = ensure_checkpointed(
        join_lookup(authors, components, ["author"], "left").select(
            "author_id", "book_count", F.coalesce("component", "author").alias("person")
        )
    )
    sort_key = F.struct(
        -F.col("book_count"), F.col("author_id").contains("/"), "author_id"
    )
    merged = (
        authors.groupBy("person")
        .agg(
            F.min_by("author_id", sort_key).alias("person_id"),
            F.count("*").alias("id_count"),
            F.sum("book_count").alias("person_book_count"),
        )
        .filter(F.col("id_count") > 1)
    )
    return join_lookup(authors, merged, ["person"], "left").select(
        "author_id",
        F.coalesce("person_id", "author_id").alias("person_id"),
        F.coalesce("id_count", F.lit(1)).alias("id_count"),
        "book_count",
        F.coalesce("person_book_count", "book_count").alias("person_book_count"),
    )


def find_same_person_links(records: DataFrame, books: DataFrame) -> DataFrame:
    """Return linked id pairs, without key prefixes, with their ``score`` and kinds of ``evidence``.

    Co-authors and ids with different surnames are never linked.
    """
    appearances = ensure_checkpointed(_build_appearances(records, books))
    links = _score_candidate_pairs(records, appearances)
    return _drop_conflicting_links(
        links, _get_coauthor_pairs(appearances), _get_surnames(records)
    )


def find_shared_features(features: DataFrame) -> DataFrame:
    """Return features shared by multiple ids, with their id count (``holders``) and ``weight``."""
    counts = (
        features.groupBy("trace")
        .agg(F.count("*").alias("holders"))
        .filter(F.col("holders") > 1)
    )
    weight = F.col("strength") / (F.col("holders") - 1)
    return ensure_checkpointed(
        join_lookup(features, counts, ["trace"]).withColumn("weight", weight)
    )


def generate_candidate_pairs(shared_features: DataFrame) -> DataFrame:
    """Return all id pairs that could reach ``MIN_LINK_SCORE``, with ``author_a`` < ``author_b``.

    Uses prefix filtering. Given the rarest feature a pair shares, each id's features that are at
    least as frequent must weigh enough in total for a link. Only features that meet this bound are
    joined, so one shared by ``n`` ids is pruned unless an id has roughly ``n`` more like it.
    """
    frequency_window = Window.partitionBy("author").orderBy(F.desc("holders"))
    frequency_limits = (
        shared_features.groupBy("author", "holders")
        .agg(F.sum("weight").alias("weight"))
        .withColumn("reach", F.sum("weight").over(frequency_window))
        .filter(F.col("reach") >= MIN_LINK_SCORE - 10.0**-_SCORE_DECIMALS)
        .groupBy("author")
        .agg(F.max("holders").alias("most_holders"))
    )
    blocking_keys = ensure_checkpointed(
        join_lookup(shared_features, frequency_limits, ["author"])
        .filter(F.col("holders") <= F.col("most_holders"))
        .select("trace", "author")
    )
    pairs = join_lookup(
        blocking_keys.toDF("trace", "author_a"),
        blocking_keys.toDF("trace", "author_b"),
        ["trace"],
    )
    return pairs.filter(F.col("author_a") < F.col("author_b")).drop("trace").distinct()


def _score_candidate_pairs(records: DataFrame, appearances: DataFrame) -> DataFrame:
    """Score each candidate pair on all its shared features, joining from the id that has fewer."""
    shared_features = find_shared_features(
        _extract_title_features(appearances).unionByName(
            _extract_name_features(records, appearances)
        )
    )
    counts = ensure_checkpointed(shared_features.groupBy("author").count())
    pairs = generate_candidate_pairs(shared_features)
    for side in ("a", "b"):
        pairs = join_lookup(
            pairs, counts.toDF(f"author_{side}", f"size_{side}"), [f"author_{side}"]
        )
    id_a = F.col("author_a")
    id_b = F.col("author_b")
    a_is_smaller = F.col("size_a") <= F.col("size_b")
    pairs = pairs.select(
        F.when(a_is_smaller, id_a).otherwise(id_b).alias("author"),
        F.when(a_is_smaller, id_b).otherwise(id_a).alias("other"),
    )
    other_features = shared_features.select(F.col("author").alias("other"), "trace")
    return (
        join_lookup(shared_features, pairs, ["author"])
        .join(other_features, ["other", "trace"], "left_semi")
        .groupBy(
            F.least("author", "other").alias("author_a"),
            F.greatest("author", "other").alias("author_b"),
        )
        .agg(
            F.round(F.sum("weight"), _SCORE_DECIMALS).alias("score"),
            F.sort_array(F.collect_set("kind")).alias("evidence"),
        )
        .filter(F.col("score") >= MIN_LINK_SCORE)
    )


def _build_consistent_components(
    links: DataFrame, coauthors: DataFrame, surnames: DataFrame
) -> DataFrame:
    """Assign each linked ``author`` a ``component``, splitting components until none conflict.

    Each iteration raises the minimum score in conflicting components by a factor of at least
    ``WEAK_LINK_RATIO``, so the iteration count is logarithmic in the highest score.
    """
    links = ensure_checkpointed(links.select("author_a", "author_b", "score"))
    resolved = None
    while resolved is None or not links.isEmpty():
        components = connected_components(links.drop("score"))
        members = ensure_checkpointed(
            components.select(F.col("node").alias("author"), "component")
        )
        conflicts = ensure_checkpointed(
            _find_conflicting_components(members, coauthors, surnames)
        )
        if conflicts.isEmpty():
            return members if resolved is None else resolved.union(members)
        valid = join_lookup(members, conflicts, ["component"], "left_anti").select(
            *members.columns
        )
        resolved = valid if resolved is None else resolved.union(valid)

        component_links = join_lookup(
            links, members.toDF("author_a", "component"), ["author_a"]
        )
        min_scores = component_links.groupBy("component").agg(
            F.min("score").alias("weakest")
        )
        links = ensure_checkpointed(
            join_lookup(
                component_links, min_scores.join(conflicts, "component"), ["component"]
            )
            .filter(F.col("score") >= WEAK_LINK_RATIO * F.col("weakest"))
            .select(*links.columns)
        )
    return resolved


def _find_conflicting_components(
    members: DataFrame, coauthors: DataFrame, surnames: DataFrame
) -> DataFrame:
    """Return the components that contain different surnames or a pair of co-authors."""
    surname_conflicts = (
        members.join(surnames, "author")
        .groupBy("component")
        .agg((F.min("surname") != F.max("surname")).alias("differ"))
        .filter("differ")
    )
    hashed_members = members.select(F.xxhash64("author").alias("low"), "component")
    coauthor_conflicts = join_lookup(coauthors, hashed_members, ["low"]).join(
        hashed_members.toDF("high", "component"), ["high", "component"], "left_semi"
    )
    return (
        surname_conflicts.select("component")
        .union(coauthor_conflicts.select("component"))
        .distinct()
    )


def _strip_id_prefix(author_id: Column) -> Column:
    """Strip any remaining key prefix from the id, e.g. ``/a/A7`` becomes ``A7``."""
    return F.coalesce(
        F.nullif(F.substring_index(author_id, "/", -1), F.lit("")), author_id
    )


def _count_books(records: DataFrame, books: DataFrame) -> DataFrame:
    is_book = passes_all(book_rules().values())
    main_author = F.when(is_book, main_author_id(F.col("authors")))
    incoming = with_publish_year(records).select(
        main_author.alias("lead"),
        F.explode(credited_author_ids(F.col("authors"))).alias("author_id"),
    )
    stored = books.filter(F.col("author_id") != "").selectExpr(
        "author_id AS lead", "author_id"
    )
    return (
        incoming.unionByName(stored)
        .groupBy("author_id")
        .agg(F.count_if(F.col("lead") == F.col("author_id")).alias("book_count"))
    )


def _build_appearances(records: DataFrame, books: DataFrame) -> DataFrame:
    """Return the distinct combinations of main ``author``, hashed ``title`` and context.

    Each edition yields one row without context, plus one per co-author and per publisher.
    ``company`` holds the context type and ``companion`` the hashed context value.
    """
    incoming = records.select(
        main_author_id(F.col("authors")).alias("author"),
        "title",
        extract_keys(F.col("authors")).alias("coauthors"),
        "publishers",
    )
    stored = books.select(F.col("author_id").alias("author"), "title", "publishers")
    contexts = F.map_from_arrays(
        F.lit([_NO_CONTEXT, "coauthor", "publisher"]),
        F.array(F.lit([_NO_CONTEXT]), "coauthors", "publishers"),
    )
    name = F.col("name")
    is_coauthor = F.col("company") == "coauthor"
    context_value = F.when(
        is_coauthor, _strip_id_prefix(strip_key_prefix(name))
    ).otherwise(folded(name))
    return (
        incoming.unionByName(stored, allowMissingColumns=True)
        .filter(F.col("author") != "")
        .withColumn("words", evaluate_once(words(F.col("title"))))
        .select(
            _strip_id_prefix(F.col("author")).alias("author"),
            F.xxhash64("words").alias("title"),
            F.size("words").alias("word_count"),
            contexts.alias("companies"),
        )
        .select(
            "author",
            "title",
            "word_count",
            F.explode("companies").alias("company", "names"),
        )
        .withColumn("name", F.explode("names"))
        .withColumn("companion", evaluate_once(context_value))
        .filter(F.col("companion") != "")
        .filter(~is_coauthor | (F.col("companion") != F.col("author")))
        .withColumn("companion", F.xxhash64("companion"))
        .select("author", "title", "word_count", "company", "companion")
        .distinct()
    )


def _extract_features(
    appearances: DataFrame, kind: str, value_col: str, default_strength: Column
) -> DataFrame:
    """Build one hashed feature per appearance from ``value_col`` and its context, if any."""
    context_type = F.col("company")
    strength = (
        F.when(context_type == "coauthor", COAUTHOR_STRENGTH)
        .when(context_type == "publisher", PUBLISHER_STRENGTH)
        .otherwise(default_strength)
    )
    return appearances.select(
        "author",
        F.xxhash64(F.lit(kind), value_col, context_type, "companion").alias("trace"),
        F.concat_ws(
            " and ", F.lit(kind), F.nullif(context_type, F.lit(_NO_CONTEXT))
        ).alias("kind"),
        strength.alias("strength"),
    )


def _extract_title_features(appearances: DataFrame) -> DataFrame:
    word_count = F.least("word_count", F.lit(len(TITLE_STRENGTH_BY_WORDS)))
    strength = F.get(F.lit(list(TITLE_STRENGTH_BY_WORDS)), word_count - 1)
    return _extract_features(
        appearances.filter(F.col("word_count") > 0), "title", "title", strength
    )


def _extract_name_features(records: DataFrame, appearances: DataFrame) -> DataFrame:
    spellings = F.array(
        tokenize_name(F.col("name")), tokenize_name(F.col("personal_name"))
    )
    names = ensure_checkpointed(
        filter_author_records(records)
        .select(
            _strip_id_prefix(F.col("author_id")).alias("author"),
            F.explode(spellings).alias("full"),
        )
        .filter(F.size("full") > 1)
        .withColumn("short", short_name(F.col("full")))
    )
    no_context = names.withColumns(
        {"company": F.lit(_NO_CONTEXT), "companion": F.lit(0).cast("long")}
    )
    with_context = join_lookup(
        appearances.filter(F.col("company") != _NO_CONTEXT).select(
            "author", "company", "companion"
        ),
        names.select("author", "short").distinct(),
        ["author"],
    )
    short_names = no_context.drop("full").unionByName(with_context)
    return (
        _extract_features(short_names, "name", "short", F.lit(SHORT_NAME_STRENGTH))
        .unionByName(
            _extract_features(
                no_context, "full name", "full", F.lit(FULL_NAME_STRENGTH)
            )
        )
        .distinct()
    )


def _canonicalize_pair(left: Column, right: Column) -> dict[str, Column]:
    return {"low": F.least(left, right), "high": F.greatest(left, right)}


def _get_coauthor_pairs(appearances: DataFrame) -> DataFrame:
    """Return the distinct pairs of co-author ids as ``low`` and ``high`` hashes."""
    coauthored = appearances.filter(F.col("company") == "coauthor")
    pairs = coauthored.withColumns(
        _canonicalize_pair(F.xxhash64("author"), F.col("companion"))
    )
    return ensure_checkpointed(pairs.select("low", "high").distinct())


def _get_surnames(records: DataFrame) -> DataFrame:
    """Return the ``surname`` of each ``author`` that has a name."""
    surname_col = surname(tokenize_name(F.col("author_name"))).alias("surname")
    surnames = get_latest_author_names(records).select(
        F.col("author_id").alias("author"), surname_col
    )
    return ensure_checkpointed(surnames.dropna())


def _drop_conflicting_links(
    links: DataFrame, coauthors: DataFrame, surnames: DataFrame
) -> DataFrame:
    """Drop the links between co-authors, and between ids that have different surnames."""
    keyed_links = links.withColumns(
        _canonicalize_pair(F.xxhash64("author_a"), F.xxhash64("author_b"))
    )
    links = keyed_links.join(coauthors, ["low", "high"], "left_anti")
    for side in ("a", "b"):
        surname_lookup = surnames.toDF(f"author_{side}", f"surname_{side}")
        links = join_lookup(links, surname_lookup, [f"author_{side}"], "left")
    surnames_compatible = F.coalesce(
        F.col("surname_a") == F.col("surname_b"), F.lit(True)
    )
    return links.filter(surnames_compatible).select(
        "author_a", "author_b", "score", "evidence"
    )
