"""Similarity join of documents on their word n-gram sets, using MinHash LSH banding.

Identical texts are first deduplicated into one *node*. Nodes that match on a band of their MinHash
signature share a bucket, identified by its smallest node, the *leader*. All buckets with the same
leader are verified together on full n-gram sets, so a group of near-duplicates is shuffled a few
times rather than once per band. A large group is split into *tiles* of bounded size, which can run
on any task. Tiles return link counts and a spanning forest, never the matching pairs.

A group too large for one tile, an *oversized bucket*, is first split by an exact filter on its
rarest n-grams (see ``prefix_filter``), so texts that only share a template are never compared.

Each node of a bucket that is still oversized is compared with the bucket's *centroid*, the n-grams
that most of its nodes contain. Nodes close enough to the centroid are guaranteed to be linked to
each other. They form a *core*, whose links are counted without pairwise comparison, so the cost is
linear in the number of near-duplicates. When only cluster membership is needed, a core only has to
be connected, so it also includes less similar texts.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from colophon.distributed.components import connected_components
from colophon.distributed.joins import join_lookup, get_shuffle_partitions
from colophon.functions.values import unique_column_name
from colophon.llm.arrays import (
    blocks,
    lengths_to_offsets,
    byte_lengths,
    hash_values,
    concat_ranges,
    run_start_mask,
    mix_bits,
    to_lists,
    rebatch_by_group,
)
from colophon.llm.columns import (
    BLOCK_BYTES,
    to_utf8_bytes,
    id_nulls_last,
    map_blocks,
    join_results,
)
from colophon.llm.prefix_filter import assign_similarity_blocks
from colophon.llm.words import split_words
from colophon.sources.workspace import (
    ScratchSpace,
    materialize_work_table,
    ensure_checkpointed,
)

# Maximum text bytes on one side of a tile. Each text counts as at least ``_MIN_TEXT_BYTES``.
TILE_BYTES = 2 << 20

_MIN_TEXT_BYTES = 2048
_VOTERS = 3
_NGRAMS_PER_PASS = 1 << 16
_MATRIX_CELLS = 1 << 21

_LINKS_SCHEMA = "node long, root long, links long"


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for linking texts whose n-gram Jaccard similarity is at least ``threshold``.

    ``gram_words`` is the n-gram length in words. A pair exactly at the threshold is found with
    probability ``recall``, and more similar pairs with higher probability.
    """

    gram_words: int = 5
    threshold: float = 0.8
    recall: float = 0.9999
    max_hashes: int = 192
    seed: int = 0

    def banding(self) -> tuple[int, int]:
        """Return the (bands, rows) that reach the recall. More rows mean fewer false positives."""
        if not (
            0 < self.threshold <= 1 and 0 < self.recall < 1 and self.gram_words > 0
        ):
            raise ValueError(
                "threshold and recall must lie between 0 and 1, and a gram needs words"
            )
        for rows in range(self.max_hashes, 0, -1):
            collision = self.threshold**rows
            bands = (
                math.log1p(-self.recall) / math.log1p(-collision)
                if 0 < collision < 1
                else 1
            )
            if (
                collision
                and math.ceil(min(bands, self.max_hashes + 1)) * rows <= self.max_hashes
            ):
                return math.ceil(bands), rows
        raise ValueError(
            f"{self.max_hashes} hashes cannot reach a recall of {self.recall}"
        )


def hash_ngrams(texts: pa.Array, ngram_size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return a 64-bit hash of every n-gram, and each text's offsets into those hashes.

    A text with fewer than ``ngram_size`` words counts as a single n-gram.
    """
    terms, codes, offsets = split_words(texts)
    term_hashes = hash_values(terms.to_pylist())
    # Pad each text with zeros so that n-grams do not span two texts.
    lengths = np.diff(offsets)
    padding = ngram_size - 1
    starts = offsets[:-1] + padding * np.arange(len(lengths))
    padded = np.zeros(len(codes) + padding * (len(lengths) + 1), np.uint64)
    padded[concat_ranges(starts, lengths)] = term_hashes[codes]
    ngrams = np.zeros(len(padded) - padding, np.uint64)
    for shift in range(ngram_size):
        ngrams += padded[shift : shift + len(ngrams)]
        mix_bits(ngrams)
    counts = np.where(lengths > 0, np.maximum(lengths - padding, 1), 0)
    return ngrams[concat_ranges(starts, counts)], lengths_to_offsets(counts)


def build_ngram_sets(texts: pa.Array, ngram_size: int) -> list[np.ndarray]:
    """Return each text's distinct n-gram hashes in ascending order."""
    ngrams, offsets = hash_ngrams(texts, ngram_size)
    sorted_hashes = (
        np.sort(ngrams[start:end].view(np.int64)) for start, end in pairwise(offsets)
    )
    return [values[run_start_mask(values)] for values in sorted_hashes]


def band_hashes(texts: pa.Array, similarity: SimilarityConfig) -> pa.Array:
    """Hash each band of each text's MinHash signature. Texts without words get an empty list."""
    bands, rows = similarity.banding()
    ngrams, all_offsets = hash_ngrams(texts, similarity.gram_words)
    rng = np.random.default_rng(similarity.seed)
    multipliers = rng.integers(2**32, size=bands * rows, dtype=np.uint32) | 1
    has_ngrams = np.diff(all_offsets) > 0
    offsets = np.append(all_offsets[:-1][has_ngrams], all_offsets[-1])
    signatures = np.empty((bands * rows, len(offsets) - 1), np.uint32)
    for block in blocks(np.diff(offsets), _NGRAMS_PER_PASS):
        block_ngrams = ngrams[offsets[block.start] : offsets[block.stop]].astype(
            np.uint32
        )
        starts = offsets[block] - offsets[block.start]
        permuted = np.empty_like(block_ngrams)
        for i, multiplier in enumerate(multipliers):
            np.minimum.reduceat(
                np.multiply(block_ngrams, multiplier, out=permuted),
                starts,
                out=signatures[i, block],
            )

    keys = np.zeros((bands, signatures.shape[1]), np.uint64)
    for row in range(rows):
        keys = mix_bits(keys + signatures[row::rows])
    return to_lists(
        keys.T.ravel().view(np.int64), lengths_to_offsets(has_ngrams * bands)
    )


def jaccard_join(
    documents: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
    tile_bytes: int = TILE_BYTES,
) -> DataFrame:
    """Add ``n_links``, the number of other rows similar to each row, and its ``class_id``.

    Rows connected by links form a cluster, whose ``class_id`` is its smallest integer id, or null
    if no row in it has an id. Texts are tokenized with ``split_words``, and null is treated as
    empty. Identical texts are always linked, and a text without words is linked only to identical
    ones. Duplicate rows count as separate copies. Empty input returns no rows.
    """
    return _cluster_documents(
        documents, similarity, id_column, text_column, tile_bytes, count_links=True
    )


def drop_near_duplicates(
    documents: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
    tile_bytes: int = TILE_BYTES,
) -> DataFrame:
    """Keep the row with the smallest id from each ``jaccard_join`` cluster.

    Null ids sort last. Ties on the id are broken by text, then by the whole row as JSON. The input
    may have any other columns. Empty input returns no rows.
    """
    packed = documents.select(
        F.col(id_column).alias("id"),
        F.col(text_column).alias("text"),
        F.struct("*").alias("row"),
    )
    clustered = _cluster_documents(
        packed, similarity, "id", "text", tile_bytes, count_links=False
    )
    min_id_rows = clustered.filter(F.col("id").eqNullSafe(F.col("class_id")))
    # Only rows with links can tie, so the others need no shuffle.
    is_linked = F.col("n_links") > 0
    first_row = F.min_by("row", F.struct("text", F.to_json("row"))).alias("row")
    deduplicated = min_id_rows.filter(is_linked).groupBy("component").agg(first_row)
    return (
        min_id_rows.filter(~is_linked)
        .select("row.*")
        .union(deduplicated.select("row.*"))
    )


def _cluster_documents(
    documents: DataFrame,
    similarity: SimilarityConfig,
    id_column: str,
    text_column: str,
    tile_bytes: int,
    count_links: bool,
) -> DataFrame:
    """Cluster similar documents and add the columns described in ``jaccard_join``.

    If ``count_links`` is false, ``n_links`` only distinguishes zero from nonzero, and linked rows
    get a ``component`` column that separates clusters with the same smallest id.
    """
    bands, _ = similarity.banding()
    join_key = {"digest": _digest(text_column)}
    texts = documents.select(
        id_nulls_last(id_column).alias("doc"),
        join_key["digest"].alias("digest"),
        to_utf8_bytes(text_column).alias("text"),
    )
    with ScratchSpace(documents.sparkSession, "jaccard") as scratch:
        nodes = scratch.table(
            _build_nodes(documents, similarity, id_column, text_column)
        )
        members = scratch.table(_join_texts(_find_candidates(nodes, bands), texts))
        verify = partial(_verify_tiles, similarity=similarity)
        oversized = ensure_checkpointed(_find_oversized_buckets(members, tile_bytes))
        if not oversized.isEmpty():
            unsplit, members = members, scratch.table(
                _split_oversized_buckets(members, oversized, similarity, scratch)
            )
            scratch.release(unsplit)
            oversized = ensure_checkpointed(
                _find_oversized_buckets(members, tile_bytes)
            )
        if oversized_bytes := oversized.agg(F.sum("total")).first()[0]:
            cores = ensure_checkpointed(
                _find_cores(members, oversized, similarity, count_links)
            )
            tiles = _build_tiles(members, cores, tile_bytes, oversized_bytes)
            links = tiles.mapInArrow(verify, _LINKS_SCHEMA).union(
                _build_core_links(cores)
            )
        else:
            links = _build_single_tiles(members).mapInArrow(verify, _LINKS_SCHEMA)
        links = scratch.table(links)
        clusters = materialize_work_table(_build_clusters(nodes, links), "classes")

    temp_id_column = unique_column_name(documents, "id")
    clusters = clusters.drop("component") if count_links else clusters
    joined = join_results(
        documents.withColumn(temp_id_column, F.col(id_column).cast("long")),
        join_key,
        clusters,
        join_lookup,
    )
    defaults = {
        "class_id": F.coalesce("class_id", temp_id_column),
        "n_links": F.coalesce("n_links", F.lit(0)),
    }
    return joined.withColumns(defaults).drop(temp_id_column)


def _digest(text_column: str) -> Column:
    return F.unhex(F.sha2(to_utf8_bytes(text_column), 256))


def _build_nodes(
    documents: DataFrame, similarity: SimilarityConfig, id_column: str, text_column: str
) -> DataFrame:
    """Build one node per distinct text, with its smallest id, row count and band hashes."""
    text = to_utf8_bytes(text_column)
    hashed = documents.select(
        F.col(id_column).cast("long").alias("id"),
        _digest(text_column).alias("digest"),
        F.length(text).alias("size"),
        map_blocks(
            text, "array<long>", lambda: partial(band_hashes, similarity=similarity)
        ).alias("keys"),
    )
    deduplicated = hashed.groupBy("digest", "size", "keys").agg(
        F.min("id").alias("id"), F.count("*").alias("copies")
    )
    return deduplicated.withColumn("node", F.monotonically_increasing_id())


def _find_candidates(nodes: DataFrame, bands: int) -> DataFrame:
    """Return the nodes that share a bucket, with their ``leaders`` by band (-1 for singletons)."""
    band_keys = nodes.select("node", F.posexplode("keys").alias("band", "key"))
    buckets = band_keys.groupBy("band", "key").agg(
        F.min("node").alias("leader"), F.count("*").alias("size")
    )
    collisions = join_lookup(
        band_keys, buckets.filter("size > 1").drop("size"), ["band", "key"]
    )
    by_band = F.map_from_entries(F.collect_list(F.struct("band", "leader")))
    leaders = F.transform(
        F.sequence(F.lit(0), F.lit(bands - 1)),
        lambda band: F.coalesce(F.col("by_band")[band], F.lit(-1)),
    )
    return (
        collisions.groupBy("node")
        .agg(by_band.alias("by_band"))
        .join(nodes, "node")
        .select(
            "node",
            id_nulls_last("id").alias("doc"),
            "digest",
            "size",
            "copies",
            leaders.alias("leaders"),
        )
    )


def _join_texts(candidates: DataFrame, texts: DataFrame) -> DataFrame:
    """Join each candidate to its text, deduplicating repeated input rows to one per node."""
    weight = F.greatest("size", F.lit(_MIN_TEXT_BYTES)).alias("weight")
    joined = join_lookup(texts, candidates, ["doc", "digest"])
    return joined.select("node", "copies", "leaders", "text", weight).dropDuplicates(
        ["node"]
    )


def _explode_leaders(members: DataFrame) -> DataFrame:
    """Explode each member into one row per distinct ``leader``."""
    return members.withColumn(
        "leader", F.explode(F.array_remove(F.array_distinct("leaders"), -1))
    )


def _find_oversized_buckets(members: DataFrame, tile_bytes: int) -> DataFrame:
    """Return the leaders whose nodes exceed ``tile_bytes``, with the ``total`` weight of each."""
    totals = (
        _explode_leaders(members).groupBy("leader").agg(F.sum("weight").alias("total"))
    )
    return totals.filter(F.col("total") > tile_bytes)


def _split_oversized_buckets(
    members: DataFrame,
    oversized: DataFrame,
    similarity: SimilarityConfig,
    scratch: ScratchSpace,
) -> DataFrame:
    """Split oversized buckets by assigning a new leader to each similarity block (``cell``).

    A member without a block is removed from its oversized buckets.
    """
    oversized_nodes = ensure_checkpointed(
        join_lookup(
            _explode_leaders(members.select("node", "leaders")), oversized, ["leader"]
        )
        .groupBy("node")
        .agg(F.collect_list("leader").alias("crowds"))
    )
    ngrams = _distinct_ngram_hashes(similarity).alias("values")
    ngram_sets = join_lookup(members, oversized_nodes, ["node"]).select("node", ngrams)
    assignments = oversized_nodes.join(
        assign_similarity_blocks(ngram_sets, similarity.threshold, scratch),
        "node",
        "left",
    )

    def remap_leader(leader: Column) -> Column:
        block_hash = F.shiftrightunsigned(F.xxhash64(leader, "cell"), 1)
        block_leader = F.when(F.col("cell").isNull(), -1).otherwise(block_hash)
        return F.when(F.array_contains("crowds", leader), block_leader).otherwise(
            leader
        )

    return (
        join_lookup(members, assignments, ["node"], "left")
        .withColumn("leaders", F.transform("leaders", remap_leader))
        .filter(F.array_max("leaders") >= 0)
        .select(*members.columns)
    )


def _distinct_ngram_hashes(similarity: SimilarityConfig) -> Column:
    """Return a column with the distinct n-gram hashes of each member's text."""

    def to_ngram_sets(texts: pa.Array) -> pa.Array:
        return pa.array(
            build_ngram_sets(texts, similarity.gram_words), pa.list_(pa.int64())
        )

    return map_blocks("text", "array<long>", lambda: to_ngram_sets)


def _find_cores(
    members: DataFrame,
    oversized: DataFrame,
    similarity: SimilarityConfig,
    count_links: bool,
) -> DataFrame:
    """Return the nodes close to the centroid of their largest oversized bucket.

    The ``core`` column holds that bucket's leader.

    For a centroid C, the intersection of two texts contains all of C except the n-grams missing
    from either, and their union contains at most C plus the extra n-grams of either. So their
    similarity reaches the threshold t if each satisfies
    ``missing + t * extra <= (1 - t) * |C| / 2``. This holds for any C, so the small sample of texts
    that vote on the centroid only affects how much work is saved.

    If ``count_links`` is false, a core is the node nearest to the centroid plus all nodes similar
    to it. That node connects them into one cluster, whether or not they are similar to each other.
    """
    assignments = ensure_checkpointed(
        join_lookup(
            _explode_leaders(members.select("node", "leaders")), oversized, ["leader"]
        )
        .groupBy("node")
        .agg(F.max(F.struct("total", "leader"))["leader"].alias("core"))
    )
    ngrams = _distinct_ngram_hashes(similarity).alias("grams")
    candidates = join_lookup(
        members.select("node", "copies", "text"), assignments, ["node"]
    )

    def get_ngrams(selected_nodes: DataFrame) -> DataFrame:
        return join_lookup(members, selected_nodes, ["node"]).select("core", ngrams)

    def join_centroids(centroids: DataFrame) -> DataFrame:
        joined = join_lookup(candidates, centroids, ["core"])
        return joined.select("node", "copies", "core", "centre", ngrams)

    samples = (
        F.min_by("node", F.xxhash64("node", F.lit(seed))) for seed in range(_VOTERS)
    )
    voters = assignments.groupBy("core").agg(F.array(*samples).alias("nodes"))
    votes = [F.col("votes")[i] for i in range(_VOTERS)]
    majority = reduce(
        F.array_union, (F.array_intersect(*pair) for pair in combinations(votes, 2))
    )
    centroids = (
        get_ngrams(voters.select("core", F.explode("nodes").alias("node")))
        .groupBy("core")
        .agg(F.collect_list("grams").alias("votes"))
        .select("core", majority.alias("centre"))
    )

    overlap = F.size(F.array_intersect("grams", "centre"))
    missing = F.size("centre") - overlap
    extra = F.size("grams") - overlap
    threshold = similarity.threshold
    if count_links:
        is_in_core = (
            missing + threshold * extra < (1 - threshold) * F.size("centre") / 2
        )
    else:
        distances = join_centroids(centroids).select(
            "core", "node", (missing + extra).alias("distance")
        )
        nearest = F.min(F.struct("distance", "node"))["node"].alias("node")
        centroids = get_ngrams(distances.groupBy("core").agg(nearest)).toDF(
            "core", "centre"
        )
        is_in_core = overlap / (F.size("centre") + extra) >= threshold
    return join_centroids(centroids).filter(is_in_core).select("node", "copies", "core")


def _build_core_links(cores: DataFrame) -> DataFrame:
    """Count the links within each core, using the same schema as the tile results."""
    totals = cores.groupBy("core").agg(
        F.min("node").alias("root"), F.sum("copies").alias("rows")
    )
    return (
        join_lookup(cores, totals, ["core"])
        .select("node", "root", (F.col("rows") - F.col("copies")).alias("links"))
        .filter("links > 0")
    )


def _build_single_tiles(members: DataFrame) -> DataFrame:
    """Build one tile per leader, containing all of its nodes."""
    tile_columns = {"core": F.col("node"), "side": F.lit(0), "facing": F.lit(0)}
    return _dealt(_explode_leaders(members).withColumns(tile_columns))


def _build_tiles(
    members: DataFrame, cores: DataFrame, tile_bytes: int, oversized_bytes: int
) -> DataFrame:
    """Hash each leader's nodes into sides, and build a tile per side and per pair of sides.

    The largest core of an oversized bucket fills the ``inner`` sides, which are compared only with
    the ``outer`` sides. A node outside all cores is treated as its own core. Sides are made smaller
    than ``tile_bytes`` when tasks would otherwise be idle: each bucket gets tasks in proportion to
    its share of ``oversized_bytes``.
    """
    with_cores = join_lookup(members, cores.select("node", "core"), ["node"], "left")
    # Use negative core ids to avoid colliding with node ids: a leader may be outside its own core.
    exploded = _explode_leaders(
        with_cores.withColumn("core", F.coalesce(-1 - F.col("core"), "node"))
    )

    main_core = F.col("main")
    total = F.col("total")
    count = F.col("count")
    num_tasks = total / oversized_bytes * get_shuffle_partitions(members.sparkSession)
    side_bytes = F.least(F.lit(tile_bytes), total / F.sqrt(2 * num_tasks))

    def count_sides(weight: Column, nodes: Column) -> Column:
        return F.least(F.ceil(weight / side_bytes), nodes).cast("int")

    core_stats = F.struct(
        F.sum("weight").alias("weight"), F.count("*").alias("count"), "core"
    )
    layouts = (
        exploded.groupBy("leader", "core")
        .agg(core_stats.alias("part"))
        .groupBy("leader")
        .agg(
            F.max("part").alias("main"),
            F.sum("part.weight").alias("total"),
            F.sum("part.count").alias("count"),
        )
        .filter(total > tile_bytes)
        .select(
            "leader",
            main_core["core"].alias("main"),
            count_sides(main_core["weight"], main_core["count"]).alias("inner"),
            count_sides(total - main_core["weight"], count - main_core["count"]).alias(
                "outer"
            ),
        )
    )

    is_inner = F.col("core") == main_core
    node_hash = F.xxhash64("node")
    outer = F.coalesce("outer", F.lit(1))
    inner = F.coalesce("inner", F.lit(0))
    side = F.when(is_inner, outer + F.pmod(node_hash, inner)).otherwise(
        F.pmod(node_hash, outer)
    )
    num_tiles = F.when(is_inner, outer).otherwise(outer + inner)
    return _dealt(
        join_lookup(exploded, layouts, ["leader"], "left")
        .withColumn("side", side.cast("int"))
        .withColumn(
            "facing",
            F.explode(F.when(num_tiles > 0, F.sequence(F.lit(0), num_tiles - 1))),
        )
    )


def _dealt(sided: DataFrame) -> DataFrame:
    """Partition rows by tile and sort by side. Range partitioning balances rows across tasks."""
    tile_key = [
        F.least("side", "facing").alias("low"),
        F.greatest("side", "facing").alias("high"),
    ]
    return (
        sided.select(
            "node", "copies", "core", "leaders", "text", "leader", "side", *tile_key
        )
        .repartitionByRange(F.xxhash64("leader", "low", "high"))
        .sortWithinPartitions("leader", "low", "high", "side", "node")
    )


def _build_clusters(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """Compute ``class_id`` and ``n_links`` for each ``digest`` that has duplicates or links."""
    link_counts = links.groupBy("node").agg(F.sum("links").alias("links"))
    components = connected_components(
        links.select("node", "root").filter("node != root").distinct()
    )
    members = (
        nodes.select("node", "digest", "id", "copies")
        .join(link_counts.join(components, "node"), "node", "left")
        .filter("copies > 1 OR links IS NOT NULL")
        .withColumn("component", F.coalesce("component", "node"))
    )
    members = ensure_checkpointed(members)
    cluster_ids = members.groupBy("component").agg(F.min("id").alias("class_id"))
    n_links = F.col("copies") - 1 + F.coalesce("links", F.lit(0))
    return join_lookup(members, cluster_ids, ["component"]).select(
        "digest", "component", "class_id", n_links.alias("n_links")
    )


def _verify_tiles(
    batches: Iterator[pa.RecordBatch], similarity: SimilarityConfig
) -> Iterator[pa.RecordBatch]:
    for batch, offsets in rebatch_by_group(batches, ["leader", "low", "high"]):
        sizes = np.add.reduceat(
            byte_lengths(batch["text"]).astype(np.int64), offsets[:-1]
        )
        for block in blocks(sizes, BLOCK_BYTES):
            rows = batch[offsets[block.start] : offsets[block.stop]]
            ngram_sets = build_ngram_sets(rows["text"], similarity.gram_words)
            columns = {
                name: rows[name].to_numpy()
                for name in ("node", "copies", "core", "leader", "side", "low", "high")
            }
            columns["leaders"] = (
                rows["leaders"].flatten().to_numpy().reshape(rows.num_rows, -1)
            )
            tile_ranges = pairwise(
                offsets[block.start : block.stop + 1] - offsets[block.start]
            )
            results = [
                _verify_tile(
                    {name: column[start:end] for name, column in columns.items()},
                    ngram_sets[start:end],
                    similarity.threshold,
                )
                for start, end in tile_ranges
            ]
            yield pa.record_batch(
                list(map(np.concatenate, zip(*results))), ["node", "root", "links"]
            )


def _verify_tile(
    tile: dict[str, np.ndarray], ngram_sets: list[np.ndarray], threshold: float
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the tile's linked nodes, their component roots, and how many rows each links to."""
    nodes, cores = tile["node"], tile["core"]
    left, right = (
        np.flatnonzero(tile["side"] == tile[name][0]) for name in ("low", "high")
    )

    # Assign each pair to its core, or else to the leader of its first matching band, so that it
    # is counted only once.
    pending = (left[:, None] < right) & (cores[left, None] != cores[right])
    owned = np.zeros_like(pending)
    for leaders in tile["leaders"].T[(tile["leaders"] >= 0).any(axis=0)]:
        matches = pending & (
            leaders[left, None] == np.where(leaders[right] < 0, -2, leaders[right])
        )
        owned |= matches & (leaders[left, None] == tile["leader"][0])
        pending &= ~matches
        if not pending.any():
            break
    left_mask = owned.any(axis=1)
    right_mask = owned.any(axis=0)
    left, right, owned = (
        left[left_mask],
        right[right_mask],
        owned[np.ix_(left_mask, right_mask)],
    )
    if not owned.size:
        return nodes[:0], nodes[:0], nodes[:0]

    sizes = np.array([len(ngrams) for ngrams in ngram_sets])
    overlaps = _intersection_sizes(
        [ngram_sets[i] for i in left], [ngram_sets[i] for i in right]
    )
    union_sizes = sizes[left, None] + sizes[right] - overlaps
    src, dst = np.nonzero(owned & (overlaps / union_sizes >= threshold))
    src, dst = left[src], right[dst]
    links = np.zeros(len(nodes), np.int64)
    np.add.at(links, src, tile["copies"][dst])
    np.add.at(links, dst, tile["copies"][src])

    roots = np.arange(len(nodes))
    while not np.array_equal(roots[src], roots[dst]):
        root_pairs = np.stack([roots[src], roots[dst]])
        np.minimum.at(roots, root_pairs.max(axis=0), root_pairs.min(axis=0))
        while not np.array_equal(roots, roots[roots]):
            roots = roots[roots]
    return nodes[links > 0], nodes[roots[links > 0]], links[links > 0]


def _intersection_sizes(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """Compute the intersection size of every left-right pair of sets by matrix multiplication."""
    sets = [*left, *right]
    set_ids = np.repeat(np.arange(len(sets)), [len(values) for values in sets])
    values = np.concatenate(sets)
    order = np.argsort(values, kind="stable")
    set_ids = set_ids[order]
    starts = np.flatnonzero(run_start_mask(values[order]))
    # Only values present on both sides get a column. Set ids ascend within each value's run.
    lengths = np.diff(starts, append=len(set_ids))
    on_both_sides = (set_ids[starts] < len(left)) & (
        set_ids[starts + lengths - 1] >= len(left)
    )
    starts = starts[on_both_sides]
    lengths = lengths[on_both_sides]

    overlaps = np.zeros((len(left), len(right)))
    chunk_size = max(_MATRIX_CELLS // len(sets), 1)
    for offset in range(0, len(starts), chunk_size):
        counts = lengths[offset : offset + chunk_size]
        incidence = np.zeros((len(sets), len(counts)), np.float32)
        chunk_set_ids = set_ids[
            concat_ranges(starts[offset : offset + chunk_size], counts)
        ]
        incidence[chunk_set_ids, np.repeat(np.arange(len(counts)), counts)] = 1
        overlaps += incidence[: len(left)] @ incidence[len(left) :].T
    return overlaps
