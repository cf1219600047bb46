"""Format conversations for training, deduplicating shared prefixes.

Conversations with a common prefix form a prefix tree with one turn per node. Sorting them by their
turns gives a depth-first traversal, so a task can build the tree from a stream. To handle skew, a
large tree is split across tasks in *runs* (contiguous ranges of the sorted order), so a third of
all conversations may share their first turn. Run boundaries depend only on the conversations and
the limits, never on the number of tasks.
"""

import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from colophon.distributed.joins import join_lookup
from colophon.distributed.numbering import add_global_row_number
from colophon.llm.arrays import blocks, lengths_to_offsets, to_lists
from colophon.llm.columns import to_valid_unicode
from colophon.llm.tokenizing import ByteLevelTokenizer, read_tokenizer
from colophon.sources.workspace import ScratchSpace, materialize_work_table

MAX_TOKENS = 16_384
MAX_CONVERSATIONS = 4096

# Target run size, in bytes of distinct turns per sequence token. This is about four sequences.
_RUN_BYTES_PER_TOKEN = 16

_TURNS_PER_PASS = 2000
_TOKENS_PER_BATCH = 1 << 20

_INTERVAL_FIELDS = "start: int, end: int"
TREE_SCHEMA = (
    "token_ids array<int>, position_ids array<int>, loss_mask array<boolean>, "
    f"nodes array<struct<{_INTERVAL_FIELDS}, conversations: int, ancestors: array<struct<{_INTERVAL_FIELDS}>>>>, "
    "members array<struct<conv_id: long, node: int>>"
)
_TURNS_TYPE = "array<struct<role: string, text: string>>"


@dataclass(frozen=True)
class ChatTemplate:
    """Template that formats a turn as ``open``, role, ``separator``, text and ``close``.

    Each of the three control strings must start with ``<`` and contain no other ``<``. Roles and
    texts are escaped by doubling backslashes and inserting one after the ``<`` of a control string.
    """

    open: str = "<|turn|>"
    separator: str = "<|text|>"
    close: str = "</s>"
    trained_role: str = "assistant"

    def __post_init__(self) -> None:
        if not all(re.fullmatch(r"<[^<\\]+", control) for control in self._controls):
            raise ValueError(
                "a control string must start with < and hold no other, nor a backslash"
            )

    @property
    def _controls(self) -> tuple[str, str, str]:
        return self.open, self.separator, self.close

    def escape(self, text: str) -> str:
        text = text.replace("\\", "\\\\")
        for control in self._controls:
            text = text.replace(control, f"<\\{control[1:]}")
        return text

    def unescape(self, text: str) -> str:
        return re.sub(r"\\(.)", r"\1", text, flags=re.DOTALL)

    def parts(self, role: str, text: str) -> tuple[str, str, str]:
        """Return the turn's prefix, body and suffix. Only the body can contribute to the loss."""
        return (
            f"{self.open}{self.escape(role)}{self.separator}",
            self.escape(text),
            self.close,
        )

    def parse(self, formatted: str) -> list[dict[str, str]]:
        """Parse a formatted conversation into turns."""
        start, middle, end = map(re.escape, self._controls)
        turns = re.findall(
            f"{start}(.*?){middle}(.*?){end}", formatted, flags=re.DOTALL
        )
        return [
            {"role": self.unescape(role), "text": self.unescape(text)}
            for role, text in turns
        ]


@dataclass(frozen=True)
class _Turn:
    said: tuple[str, str]
    ids: np.ndarray
    trained: slice


@dataclass
class _TreeBuilder:
    """Builder for one training sequence that tracks the path to the most recently added node."""

    ids: list[np.ndarray] = field(default_factory=list)
    positions: list[np.ndarray] = field(default_factory=list)
    masks: list[np.ndarray] = field(default_factory=list)
    nodes: list[dict] = field(default_factory=list)
    members: list[dict] = field(default_factory=list)
    path: list[tuple[tuple[str, str], int]] = field(default_factory=list)
    size: int = 0

    def shared_turns(self, turns: list[_Turn]) -> int:
        depth = min(len(turns), len(self.path))
        return next(
            (i for i in range(depth) if turns[i].said != self.path[i][0]), depth
        )

    def add(self, conv_id: int | None, turns: list[_Turn]) -> None:
        del self.path[self.shared_turns(turns) :]
        for turn in turns[len(self.path) :]:
            self._add_node(turn)
        for _, node_index in self.path:
            self.nodes[node_index]["conversations"] += 1
        self.members.append({"conv_id": conv_id, "node": self.path[-1][1]})

    def _add_node(self, turn: _Turn) -> None:
        ancestors = (
            _get_attention_intervals(self.nodes[self.path[-1][1]]) if self.path else []
        )
        prefix_len = sum(interval["end"] - interval["start"] for interval in ancestors)
        mask = np.zeros(len(turn.ids), bool)
        mask[turn.trained] = True
        self.ids.append(turn.ids)
        self.positions.append(
            np.arange(prefix_len, prefix_len + len(turn.ids), dtype=np.int32)
        )
        self.masks.append(mask)
        self.path.append((turn.said, len(self.nodes)))
        start, self.size = self.size, self.size + len(turn.ids)
        self.nodes.append(
            {
                "start": start,
                "end": self.size,
                "conversations": 0,
                "ancestors": ancestors,
            }
        )


def _get_attention_intervals(node: dict) -> list[dict]:
    """Return the token intervals of a node and its ancestors, merging adjacent intervals."""
    ancestors = node["ancestors"]
    if ancestors and ancestors[-1]["end"] == node["start"]:
        return [*ancestors[:-1], {"start": ancestors[-1]["start"], "end": node["end"]}]
    return [*ancestors, {"start": node["start"], "end": node["end"]}]


def build_chat_trees(
    turns: DataFrame,
    tokenizer_path: str,
    template: ChatTemplate = ChatTemplate(),
    max_tokens: int = MAX_TOKENS,
    max_conversations: int = MAX_CONVERSATIONS,
) -> DataFrame:
    """Build a training sequence per prefix tree from ``conv_id``, ``turn``, ``role`` and ``text``.

    ``token_ids`` contains each node's tokens once, in depth-first order. ``position_ids`` gives
    each token's position within its conversation, and ``loss_mask`` marks the trained role's text.
    A token may attend to earlier tokens in its node and to that node's ``ancestors`` intervals.
    Each node counts the ``conversations`` that pass through it, for loss weighting. ``members``
    maps each conversation to its final node.

    A tree that would exceed ``max_tokens`` or ``max_conversations``, or that crosses a run
    boundary, continues in a new sequence that repeats the shared prefix. Conversations are never
    split or truncated.

    A null role or text is treated as empty. Every row is a turn: null turn numbers sort last, and
    ties are broken by role and text. Rows with a null ``conv_id`` form one conversation. Empty
    input produces no trees.
    """
    tokenizer_spec = read_tokenizer(tokenizer_path)
    message = F.struct(
        to_valid_unicode("role").alias("role"), to_valid_unicode("text").alias("text")
    )
    sortable_turn = F.struct(
        F.col("turn").isNull().alias("unnumbered"), "turn", message.alias("said")
    )
    # Wrap the id in a struct to make the join key null-safe.
    join_key = F.struct(F.col("conv_id").cast("long").alias("conv_id"))
    turns = turns.select(join_key.alias("key"), sortable_turn.alias("placed"))
    turn_hashes = F.transform("turns", lambda turn: F.xxhash64(turn))
    conversations_df = (
        turns.groupBy("key")
        .agg(F.array_sort(F.collect_list("placed"))["said"].alias("turns"))
        .join(
            _assign_runs(turns, _RUN_BYTES_PER_TOKEN * max_tokens, max_conversations),
            "key",
        )
        .select("run", "key.conv_id", "turns")
        .repartitionByRange("run")
        .sortWithinPartitions("run", turn_hashes, "conv_id")
    )

    def build_trees(batches: Iterator[pa.RecordBatch]) -> Iterator[_TreeBuilder]:
        tree, last_run = _TreeBuilder(), None
        for run, conv_id, encoded_turns in _encode_conversations(
            batches, tokenizer_spec, template
        ):
            n_shared, last_run = (
                tree.shared_turns(encoded_turns) if run == last_run else 0
            ), run
            n_new_tokens = sum(len(turn.ids) for turn in encoded_turns[n_shared:])
            overflows = n_new_tokens and tree.size + n_new_tokens > max_tokens
            if tree.members and (
                not n_shared or overflows or len(tree.members) >= max_conversations
            ):
                yield tree
                tree = _TreeBuilder()
            tree.add(conv_id, encoded_turns)
        if tree.members:
            yield tree

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, buffered_tokens = [], 0
        for tree in build_trees(batches):
            buffer.append(tree)
            buffered_tokens += tree.size
            if buffered_tokens >= _TOKENS_PER_BATCH:
                yield _trees_to_batch(buffer)
                buffer, buffered_tokens = [], 0
        if buffer:
            yield _trees_to_batch(buffer)

    return conversations_df.mapInArrow(encode_partition, TREE_SCHEMA)


def _assign_runs(turns: DataFrame, run_bytes: int, max_conversations: int) -> DataFrame:
    """Split each tree evenly into runs and assign each conversation a ``run``.

    A run is identified by the row number of its first conversation in the sorted order.
    """
    message = F.col("placed.said")
    size = F.octet_length(message["role"]) + F.octet_length(message["text"]) + 1
    node = F.struct(F.xxhash64(message).alias("hash"), size.alias("size"))
    nodes = F.array_sort(F.collect_list(F.col("placed").withField("said", node)))[
        "said"
    ]
    with ScratchSpace(turns.sparkSession, "outlines") as scratch:
        paths_df = scratch.table(turns.groupBy("key").agg(nodes.alias("nodes")))
        numbered_df = add_global_row_number(
            paths_df, ["nodes", "key"], "number", scratch
        )
        numbered_df = numbered_df.withColumn("root", F.col("nodes")[0]["hash"])
        sizes_df = (
            numbered_df.select("root", F.inline("nodes"))
            .distinct()
            .groupBy("root")
            .sum("size")
        )
        trees_df = numbered_df.groupBy("root").agg(
            F.min("number").alias("first"), F.count("*").alias("n")
        )
        run_count = F.ceil(F.col("sum(size)") / run_bytes)
        run_length = F.least(F.ceil(F.col("n") / run_count), F.lit(max_conversations))
        trees_df = trees_df.join(sizes_df, "root").select(
            "root", "first", run_length.alias("length")
        )
        run = F.col("number") - (F.col("number") - F.col("first")) % F.col("length")
        runs_df = join_lookup(numbered_df, trees_df, ["root"]).select(
            "key", run.alias("run")
        )
        return materialize_work_table(runs_df, "runs")


def _encode_conversations(
    batches: Iterator[pa.RecordBatch], tokenizer_spec: str, template: ChatTemplate
) -> Iterator[tuple[int, int | None, list[_Turn]]]:
    tokenizer = None
    for batch in batches:
        turn_counts = batch["turns"].value_lengths().to_numpy()
        for block in blocks(turn_counts, _TURNS_PER_PASS):
            tokenizer = tokenizer or ByteLevelTokenizer(tokenizer_spec)
            roles, texts = (
                column.to_pylist()
                for column in batch["turns"][block].flatten().flatten()
            )
            messages = list(zip(roles, texts))
            ids, offsets = tokenizer.encode(
                pa.array([p for m in messages for p in template.parts(*m)])
            )
            turns = []
            for i, (role, text) in enumerate(messages):
                start, body_start, body_end, end = offsets[3 * i : 3 * i + 4].tolist()
                loss_slice = (
                    slice(body_start - start, body_end - start)
                    if role == template.trained_role
                    else slice(0)
                )
                turns.append(
                    _Turn((role, text), ids[start:end].astype(np.int32), loss_slice)
                )
            turn_ranges = pairwise(lengths_to_offsets(turn_counts[block]))
            runs, conv_ids = (
                batch[name][block].to_pylist() for name in ("run", "conv_id")
            )
            for run, conv_id, (turn_start, turn_end) in zip(
                runs, conv_ids, turn_ranges
            ):
                yield run, conv_id, turns[turn_start:turn_end]


def _trees_to_batch(trees: list[_TreeBuilder]) -> pa.RecordBatch:
    offsets = lengths_to_offsets([tree.size for tree in trees])
    interval_fields = [("start", pa.int32()), ("end", pa.int32())]
    ancestors_field = ("ancestors", pa.list_(pa.struct(interval_fields)))
    node_type = pa.struct(
        [*interval_fields, ("conversations", pa.int32()), ancestors_field]
    )
    member_type = pa.struct([("conv_id", pa.int64()), ("node", pa.int32())])

    def build_list_column(name: str) -> pa.Array:
        return to_lists(
            np.concatenate([a for tree in trees for a in getattr(tree, name)]), offsets
        )

    return pa.record_batch(
        {
            "token_ids": build_list_column("ids"),
            "position_ids": build_list_column("positions"),
            "loss_mask": build_list_column("masks"),
            "nodes": pa.array([tree.nodes for tree in trees], pa.list_(node_type)),
            "members": pa.array(
                [tree.members for tree in trees], pa.list_(member_type)
            ),
        }
    )


def read_chat_trees(
    trees_df: DataFrame, tokenizer_path: str, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Reconstruct each conversation from the tokens that its final node attends to.

    Returns ``conv_id``, the ``formatted`` text, its ``turns`` and ``loss_text`` (the unescaped text
    selected by the loss mask). Fails if position ids along a path are not consecutive from zero.
    """
    tokenizer_spec = read_tokenizer(tokenizer_path)
    turn_type = pa.struct([("role", pa.string()), ("text", pa.string())])
    text_fields = [(name, pa.string()) for name in ("formatted", "loss_text")]
    schema = pa.schema(
        [("conv_id", pa.int64()), *text_fields, ("turns", pa.list_(turn_type))]
    )

    def decode_tree(
        tree: dict[str, pa.Scalar], tokenizer: ByteLevelTokenizer
    ) -> Iterator[dict]:
        ids, positions, mask = (
            tree[name].values.to_numpy(zero_copy_only=False)
            for name in ("token_ids", "position_ids", "loss_mask")
        )
        nodes = tree["nodes"].as_py()
        for node_index, members in groupby(tree["members"].as_py(), itemgetter("node")):
            path_indices = np.concatenate(
                [
                    np.arange(i["start"], i["end"])
                    for i in _get_attention_intervals(nodes[node_index])
                ]
            )
            if not np.array_equal(
                positions[path_indices], np.arange(len(path_indices))
            ):
                raise ValueError("position ids do not follow the attention intervals")
            formatted = tokenizer.decode(ids[path_indices])
            loss_text = template.unescape(
                tokenizer.decode(ids[path_indices[mask[path_indices]]])
            )
            decoded = {
                "formatted": formatted,
                "loss_text": loss_text,
                "turns": template.parse(formatted),
            }
            yield from ({"conv_id": member["conv_id"], **decoded} for member in members)

    def decode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, buffer, buffered_chars = None, [], 0
        for batch in batches:
            tokenizer = tokenizer or ByteLevelTokenizer(tokenizer_spec)
            for row in zip(*batch.columns):
                for conversation in decode_tree(
                    dict(zip(batch.schema.names, row)), tokenizer
                ):
                    buffer.append(conversation)
                    buffered_chars += len(conversation["formatted"])
                    if buffered_chars >= _TOKENS_PER_BATCH:
                        yield pa.RecordBatch.from_pylist(buffer, schema)
                        buffer, buffered_chars = [], 0
        yield pa.RecordBatch.from_pylist(buffer, schema)

    projected_df = trees_df.select(
        "token_ids", "position_ids", "loss_mask", "nodes", "members"
    )
    return projected_df.mapInArrow(
        decode_partition,
        f"conv_id long, formatted string, loss_text string, turns {_TURNS_TYPE}",
    )
