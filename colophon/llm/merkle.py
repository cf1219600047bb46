"""Build a Merkle manifest for a dataset: one root hash and an inclusion proof for each row.

Each group of rows has its own binary tree, so it can be verified or distributed independently. The
group roots (subroots) are the leaves of a top-level tree. Each internal node is the SHA-256 of its
children's hex digests. A trailing node without a sibling is hashed alone.

Proofs are built by pointer jumping. Every node points to an ancestor, initially its parent, and
stores the siblings along that path. A self-join appends the ancestor's partial proof and copies its
pointer, doubling the distance. A tree of height h needs log2(h) joins: six for a trillion rows.
Levels that are no longer referenced are dropped, so the total work stays linear.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from hashlib import sha256
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from colophon.distributed.joins import join_lookup, salted_join
from colophon.distributed.numbering import add_global_row_number
from colophon.functions.values import quoted_col
from colophon.llm.arrays import rebatch_by_group
from colophon.sources.workspace import ScratchSpace, materialize_work_table

# Number of tree levels built per shuffle, from blocks of 2**LEVELS_PER_PASS nodes.
LEVELS_PER_PASS = 10

# A node has at most 2**d descendants at distance d, so join skew is negligible up to this distance.
_COOL_DISTANCE = 8

# ID of the top-level tree. Group trees use their first entry number as their ID.
_TOP_TREE = -1

_NODE_SCHEMA = (
    "tree long, level long, place long, size long, digest binary, sibling binary"
)


@dataclass(frozen=True)
class ManifestLayout:
    """The ordered ``fields`` hashed into each leaf, and the columns that group and sort leaves."""

    fields: Sequence[str] = ("doc_id", "source", "lang", "n_chars", "text")
    group_column: str = "lang"
    id_column: str = "doc_id"

    def leaf(self) -> Column:
        """Return the hex digest of the fields, each as ``<byte length>:<text>`` or ``-`` if null."""
        texts = (quoted_col(field).cast("string") for field in self.fields)
        prefixed = (
            F.concat(F.octet_length(t).cast("string"), F.lit(":"), t) for t in texts
        )
        return F.sha2(
            F.concat(*(F.coalesce(field, F.lit("-")) for field in prefixed)), 256
        )


def build_manifest(
    df: DataFrame,
    layout: ManifestLayout = ManifestLayout(),
    levels_per_pass: int = LEVELS_PER_PASS,
) -> DataFrame:
    """Build a manifest with one ``entry`` per row, numbered from 0, without the document text.

    Each entry has the row's ``id``, ``group`` and ``leaf``, the group's ``subroot``, the ``root``
    and an inclusion proof. From the leaf upwards, ``siblings`` holds each level's sibling digest
    (empty if there is none) and ``on_left`` indicates whether that sibling is the left child.

    Entries are sorted by group, id and leaf hash, ascending with nulls first. Duplicate rows each
    get an entry. In a single-row group, the leaf is also the subroot. Columns outside the layout
    are ignored. Empty input produces no entries and no root.
    """
    with ScratchSpace(df.sparkSession, "merkle") as scratch:
        leaves, groups = _assign_leaf_positions(df, layout, scratch)
        group_count, max_group_size = groups.agg(F.count("*"), F.max("size")).first()
        height = _tree_height(max_group_size or 0)
        top_height = _tree_height(group_count)

        group_nodes = _build_nodes(leaves, height, levels_per_pass, scratch)
        subroots = group_nodes.filter("sibling IS NULL").select("tree", "digest")
        subroots = add_global_row_number(subroots, ["tree"], "rank", scratch)
        top_leaves = subroots.withColumns(
            {
                "tree": F.lit(_TOP_TREE),
                "place": F.col("rank"),
                "size": F.lit(group_count),
            }
        )
        top_nodes = _build_nodes(top_leaves, top_height, levels_per_pass, scratch)
        root = (
            top_nodes.filter("sibling IS NULL").agg(F.first(_hex("digest"))).first()[0]
        )

        subroots = subroots.withColumnRenamed("digest", "subroot")
        pointers = _build_parent_pointers(group_nodes.union(top_nodes), subroots)
        proofs = _build_proofs(pointers, height + top_height, top_height, scratch)

        # A single-row group's leaf is a top-level tree node. If it is also the root, its proof is empty.
        leaf_address = F.when(F.col("size") > 1, _node_address("tree", 0, "place"))
        entries = (
            join_lookup(leaves, subroots, ["tree"])
            .withColumn(
                "node", leaf_address.otherwise(_node_address(_TOP_TREE, 0, "rank"))
            )
            .join(proofs, "node", "left")
        )
        manifest = entries.select(
            "entry",
            "id",
            "group",
            _hex("digest").alias("leaf"),
            _hex("subroot").alias("subroot"),
            F.lit(root).cast("string").alias("root"),
            *(
                F.coalesce(name, F.array()).alias(name)
                for name in ("siblings", "on_left")
            ),
        )
        return materialize_work_table(manifest, "manifest")


def fold_proof(leaf: Column, siblings: Column, on_left: Column) -> Column:
    """Compute the root from a leaf and its proof. Only the correct leaf yields the expected root."""

    def hash_parent(node: Column, step: Column) -> Column:
        sibling = _hex(step["sibling"])
        children = F.when(step["is_left"], F.concat(sibling, node))
        return F.sha2(children.otherwise(F.concat(node, sibling)), 256)

    steps = F.arrays_zip(siblings.alias("sibling"), on_left.alias("is_left"))
    return F.aggregate(steps, leaf, hash_parent)


def proof_digest(siblings: Column) -> Column:
    """Return the SHA-256 of a proof's hex-encoded siblings, for comparing proofs."""
    return F.sha2(F.array_join(F.transform(siblings, _hex), ""), 256)


def verify_rows(
    df: DataFrame,
    manifest: DataFrame,
    layout: ManifestLayout = ManifestLayout(),
    root: str | None = None,
) -> DataFrame:
    """Return the manifest entry, ``folded_root`` and ``verified`` flag for each distinct row.

    Each row's leaf hash is recomputed and folded with the entry's proof. The result must equal
    ``root``, which defaults to the manifest's root. Pass a published root if the manifest is
    untrusted.

    A row matches the first entry with the same leaf hash, falling back to the first with the same
    id (null-safe). Unmatched rows fail verification and have nulls in all manifest columns except
    ``id``. Duplicates are verified once and counted in ``copies``. Empty input gives an empty result.
    """
    row_hashes = df.select(
        quoted_col(layout.id_column).alias("id"), layout.leaf().alias("claimed")
    )
    # Wrap the id in a struct to make the join null-safe.
    join_key = F.struct("id").alias("key")
    by_leaf = manifest.groupBy(F.col("leaf").alias("claimed")).agg(
        F.min("entry").alias("exact")
    )
    by_id = manifest.groupBy(join_key).agg(F.min("entry").alias("first"))
    expected_root = F.col("root") if root is None else F.lit(root)
    with ScratchSpace(df.sparkSession, "claims") as scratch:
        distinct_rows = scratch.table(
            row_hashes.groupBy("id", "claimed").count().withColumn("key", join_key)
        )
        distinct_rows = scratch.table(
            salted_join(distinct_rows, by_id, ["key"], "left")
            .join(by_leaf, "claimed", "left")
            .select(
                "id", "claimed", "count", F.coalesce("exact", "first").alias("entry")
            )
        )
        computed_root = fold_proof(
            F.col("claimed"), F.col("siblings"), F.col("on_left")
        )
        results = (
            salted_join(distinct_rows, manifest.drop("id"), ["entry"], "left")
            .select(
                *manifest.columns,
                F.col("count").alias("copies"),
                computed_root.alias("folded_root"),
            )
            .withColumn(
                "verified",
                F.coalesce(F.col("folded_root") == expected_root, F.lit(False)),
            )
        )
        return materialize_work_table(results, "verified")


def find_missing_entries(manifest: DataFrame, results: DataFrame) -> DataFrame:
    """Return entries with no row verified by ``verify_rows``, indicating modified or missing rows."""
    # Duplicate rows have consecutive entry numbers.
    end_entry = (F.col("entry") + F.col("copies")).alias("until")
    joined = join_lookup(
        manifest, results.filter("verified").select("leaf", end_entry), ["leaf"], "left"
    )
    return joined.filter("until IS NULL OR entry >= until").select(*manifest.columns)


def _hex(digest: str | Column) -> Column:
    return F.lower(F.hex(digest))


def _tree_height(leaf_count: int) -> int:
    return max(leaf_count - 1, 0).bit_length()


def _node_address(*parts: int | str | Column) -> Column:
    """Build a struct of a node's tree ID, level above the leaves and position within that level."""
    columns = (F.col(part) if isinstance(part, str) else F.lit(part) for part in parts)
    names = ("tree", "level", "place")
    return F.struct(
        *(column.cast("long").alias(name) for column, name in zip(columns, names))
    )


def _assign_leaf_positions(
    df: DataFrame, layout: ManifestLayout, scratch: ScratchSpace
) -> tuple[DataFrame, DataFrame]:
    """Return the leaves with their tree ID, position and tree size, plus the table of groups."""
    hashed = scratch.table(
        df.select(
            quoted_col(layout.group_column).alias("group"),
            quoted_col(layout.id_column).alias("id"),
            F.unhex(layout.leaf()).alias("digest"),
        )
    )
    numbered = add_global_row_number(
        hashed, ["group", "id", "digest"], "entry", scratch
    )
    keyed = numbered.withColumn("key", F.struct("group"))
    groups = scratch.table(
        keyed.groupBy("key").agg(
            F.min("entry").alias("tree"), F.count("*").alias("size")
        )
    )
    leaves = join_lookup(keyed, groups, ["key"]).withColumn(
        "place", F.col("entry") - F.col("tree")
    )
    return leaves, groups


def _build_nodes(
    leaves: DataFrame, height: int, levels_per_pass: int, scratch: ScratchSpace
) -> DataFrame:
    """Build all tree nodes with their ``sibling`` digest, which is null only for roots."""
    passes = []
    frontier = leaves.select("tree", "place", "size", "digest")
    for level in range(0, max(height, 1), levels_per_pass):
        nodes = scratch.table(
            frontier.withColumn("block", F.shiftright("place", levels_per_pass))
            .repartition("tree", "block")
            .sortWithinPartitions("tree", "place")
            .mapInArrow(
                partial(_hash_blocks, first_level=level, levels=levels_per_pass),
                _NODE_SCHEMA,
            )
        )
        is_frontier = F.col("sibling").isNull() & (
            F.col("size") > 2 ** (level + levels_per_pass)
        )
        passes.append(nodes.filter(~is_frontier))
        frontier = nodes.filter(is_frontier).select(*frontier.columns)
    return reduce(DataFrame.union, passes)


def _hash_blocks(
    batches: Iterator[pa.RecordBatch], first_level: int, levels: int
) -> Iterator[pa.RecordBatch]:
    """Yield each block's nodes with their sibling digests, and its root with its own digest."""
    int_fields = [(name, pa.int64()) for name in ("tree", "level", "place", "size")]
    node_type = pa.struct(
        [*int_fields, ("digest", pa.binary()), ("sibling", pa.binary())]
    )
    for batch, bounds in rebatch_by_group(batches, ["tree", "block"]):
        columns, nodes = batch.to_pydict(), []
        for start, end in pairwise(bounds):
            tree, first_position, size = (
                columns[name][start] for name in ("tree", "place", "size")
            )
            level, digests = first_level, columns["digest"][start:end]
            while level < first_level + levels and size > 2**level:
                padded = [*digests, b""]
                nodes += [
                    (tree, level, first_position + i, size, None, padded[i ^ 1])
                    for i in range(len(digests))
                ]
                pairs = zip(padded[::2], padded[1::2])
                digests = [
                    sha256((left + right).hex().encode()).digest()
                    for left, right in pairs
                ]
                level, first_position = level + 1, first_position // 2
            nodes.append((tree, level, first_position, size, digests[0], None))
        yield pa.RecordBatch.from_struct_array(pa.array(nodes, node_type))


def _build_parent_pointers(nodes: DataFrame, subroots: DataFrame) -> DataFrame:
    """Return each non-root ``node`` with its parent as ``ancestor`` and a one-sibling partial proof.

    Subroots use their address in the top-level tree, which links all the trees into one.
    """
    level, position = F.col("level"), F.col("place")

    def to_pointers(children: DataFrame, parent: Column) -> DataFrame:
        return children.filter("sibling IS NOT NULL").select(
            _node_address("tree", level, position).alias("node"),
            parent.alias("ancestor"),
            F.array("sibling").alias("siblings"),
            F.array(position % 2 == 1).alias("on_left"),
        )

    is_subroot_child = F.expr("size <= shiftleft(2L, int(level))") & (
        F.col("tree") != _TOP_TREE
    )
    inner = to_pointers(
        nodes.filter(~is_subroot_child),
        _node_address("tree", level + 1, F.shiftright(position, 1)),
    )
    subroot_children = nodes.filter(is_subroot_child).join(subroots, "tree")
    return inner.union(
        to_pointers(subroot_children, _node_address(_TOP_TREE, 0, "rank"))
    )


def _build_proofs(
    pointers: DataFrame, max_depth: int, top_height: int, scratch: ScratchSpace
) -> DataFrame:
    """Build each leaf's full proof. Leaves must be at most ``max_depth`` levels below the root."""
    points_to_root = F.col("ancestor") == _node_address(_TOP_TREE, top_height, 0)
    for distance in (2**jump for jump in range(_tree_height(max_depth))):
        # Only every other remaining level is referenced again. Groups differ in height, so pointers
        # can enter the top-level tree at any level and all of its nodes must be retained.
        is_top = F.col("node.tree") == _TOP_TREE
        level_offset = F.col("node.level") % (2 * distance)
        retained = pointers.filter(is_top | (level_offset == 0))
        ancestors = pointers.filter(is_top | (level_offset == distance))
        ancestors = ancestors.toDF(
            "ancestor", "further", "more_siblings", "more_on_left"
        )
        join = DataFrame.join if distance <= _COOL_DISTANCE else join_lookup
        advanced = join(
            retained.filter(~points_to_root), ancestors, ["ancestor"]
        ).select(
            "node",
            F.col("further").alias("ancestor"),
            F.concat("siblings", "more_siblings").alias("siblings"),
            F.concat("on_left", "more_on_left").alias("on_left"),
        )
        previous = pointers
        pointers = scratch.table(advanced.union(retained.filter(points_to_root)))
        scratch.release(previous)
    return pointers.drop("ancestor")
