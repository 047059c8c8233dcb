"""Format conversations as prefix trees, so that shared turns are stored and computed only once.

Conversations with a common prefix are sorted, which gives the depth-first order of their tree, and each turn is
emitted on its first visit. Position ids are relative to the token's own conversation, and each turn lists the token
ranges of its ancestors. Attending to those ranges and causally to itself gives a turn the same context as unmerged.

A very common prefix, such as a system prompt, is never collected into one task. Its branches are bucketed into
groups of bounded size, and the prefix is repeated once per tree.
"""

from collections.abc import Collection, Iterable, Iterator
from itertools import groupby, islice, takewhile
from operator import attrgetter, eq
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from vigia.llm.batches import concat_ranges
from vigia.llm.bpe import BpeTokenizer, Encoder
from vigia.llm.chat_template import MARKERS, parse_turns, render_turn, unescape
from vigia.llm.corpus import null_to_empty
from vigia.operators.joins import broadcast_if_small, join_skewed
from vigia.operators.ranking import cumulative_window
from vigia.session import checkpoint

MAX_TOKENS = 32_768
LOSS_ROLES = ("assistant",)

_BYTES_PER_TOKEN = 3
_PARTS = ("head", "body", "tail")
_ROWS_PER_STEP = 1024
_TOKENS_PER_BATCH = 1 << 18
_TREE_SCHEMA = (
    "tree_id string, token_ids array<int>, position_ids array<int>, loss_mask array<boolean>,"
    " nodes array<struct<start: int, end: int, conversations: int, ancestors: array<struct<start: int, end: int>>>>,"
    " conversations array<struct<conv_id: bigint, last_node: int>>"
)


class _Turn(NamedTuple):
    """A turn's ``size`` token ``ids``, packed as bytes. The loss covers ``learned`` tokens after the first ``head``."""

    ids: bytes
    size: int
    head: int
    learned: int


class _Conversation(NamedTuple):
    group: str
    conv_id: int | None
    turns: list[_Turn]


class _PrefixTree:
    """A prefix tree built in depth-first order. ``_path`` holds the nodes of the most recently added conversation."""

    def __init__(self, tree_id: str):
        self._tree_id, self._size = tree_id, 0
        self._path: list[int] = []
        self._turns: list[_Turn] = []
        self._nodes: list[dict] = []
        self._members: list[tuple[int | None, int]] = []

    def add(self, conversation: _Conversation, max_tokens: int) -> bool:
        """Add a conversation, or return False if its new turns would push a non-empty tree over ``max_tokens``."""
        turns = conversation.turns
        prefix_length = sum(
            takewhile(bool, map(eq, turns, (self._turns[node] for node in self._path)))
        )
        n_new_tokens = sum(turn.size for turn in turns[prefix_length:])
        if self._path and n_new_tokens and self._size + n_new_tokens > max_tokens:
            return False
        del self._path[prefix_length:]
        for turn in turns[prefix_length:]:
            self._append(turn)
        for node in self._path:
            self._nodes[node]["conversations"] += 1
        self._members.append((conversation.conv_id, self._path[-1]))
        return True

    def _append(self, turn: _Turn) -> None:
        ancestors = []
        if self._path:
            parent = self._nodes[self._path[-1]]
            ancestors = [*parent["ancestors"], (parent["start"], parent["end"])]
            if len(ancestors) > 1 and ancestors[-2][1] == parent["start"]:
                ancestors[-2:] = [(ancestors[-2][0], parent["end"])]
        start, self._size = self._size, self._size + turn.size
        self._path.append(len(self._nodes))
        self._turns.append(turn)
        self._nodes.append(
            {
                "start": start,
                "end": self._size,
                "conversations": 0,
                "ancestors": ancestors,
            }
        )

    def row(self) -> dict:
        ids, *counts = zip(*self._turns)
        sizes, head_lengths, loss_lengths = np.array(counts)
        positions = np.array(
            [
                sum(end - start for start, end in node["ancestors"])
                for node in self._nodes
            ]
        )
        loss_mask = np.zeros(self._size, bool)
        loss_mask[
            concat_ranges(np.cumsum(sizes) - sizes + head_lengths, loss_lengths)
        ] = True
        return {
            "tree_id": self._tree_id,
            "token_ids": np.frombuffer(b"".join(ids), np.int32),
            "position_ids": concat_ranges(positions, sizes).astype(np.int32),
            "loss_mask": loss_mask,
            "nodes": self._nodes,
            "conversations": self._members,
        }


def _encode_turns(turns: pa.StructArray, encoder: Encoder) -> Iterator[_Turn]:
    interleaved_order = (
        np.arange(len(_PARTS) * len(turns)).reshape(len(_PARTS), -1).T.ravel()
    )
    parts = encoder.encode(
        pa.concat_arrays([turns.field(part) for part in _PARTS]).take(interleaved_order)
    )
    ids = parts.flatten().to_numpy()
    lengths = parts.value_lengths().to_numpy().reshape(-1, len(_PARTS))
    loss_lengths = lengths[:, 1] * turns.field("learned").to_numpy(zero_copy_only=False)
    sizes = lengths.sum(axis=1)
    for end, size, n_head, n_loss in np.column_stack(
        [np.cumsum(sizes), sizes, lengths[:, 0], loss_lengths]
    ).tolist():
        yield _Turn(ids[end - size : end].tobytes(), size, n_head, n_loss)


def _encode_conversations(
    batches: Iterable[pa.RecordBatch], tokenizer: BpeTokenizer
) -> Iterator[_Conversation]:
    """Yield each conversation with its turns tokenized."""
    encoder = None
    for chunk in (
        batch[i : i + _ROWS_PER_STEP]
        for batch in batches
        for i in range(0, len(batch), _ROWS_PER_STEP)
    ):
        encoder = encoder or tokenizer.encoder()
        turns = _encode_turns(chunk["turns"].flatten(), encoder)
        columns = chunk["group"], chunk["conv_id"], chunk["turns"].value_lengths()
        for group, conv_id, n_turns in zip(*(column.to_pylist() for column in columns)):
            yield _Conversation(group, conv_id, list(islice(turns, n_turns)))


def _build_trees(
    conversations: Iterable[_Conversation], max_tokens: int
) -> Iterator[dict]:
    for group, members in groupby(conversations, attrgetter("group")):
        tree_index, tree = 0, _PrefixTree(f"{group}-0")
        for conversation in members:
            while not tree.add(conversation, max_tokens):
                yield tree.row()
                tree_index += 1
                tree = _PrefixTree(f"{group}-{tree_index}")
        yield tree.row()


def _conversation_key() -> Column:
    """Return a non-null join key, so that rows with a null ``conv_id`` still match."""
    return F.struct("conv_id").alias("conversation")


def _assemble_conversations(
    turns: DataFrame, groups: DataFrame, loss_roles: Collection[str]
) -> DataFrame:
    """Return one row per conversation with its rendered ``turns`` in order, partitioned by ``group``.

    The aggregation reuses the ``group`` partitioning, so the text is shuffled only once if ``groups`` is broadcast.
    """
    sortable = F.struct(
        F.isnull("turn"),
        "turn",
        null_to_empty("role").alias("role"),
        null_to_empty("text").alias("text"),
    )

    def render(turn: Column) -> Column:
        return render_turn(turn.role, turn.text).withField(
            "learned", turn.role.isin(*loss_roles)
        )

    return (
        turns.select(_conversation_key(), sortable.alias("ordered"))
        .join(broadcast_if_small(groups), "conversation")
        .repartition("group")
        .groupBy("group", F.col("conversation.conv_id").alias("conv_id"))
        .agg(
            F.transform(F.sort_array(F.collect_list("ordered")), render).alias("turns")
        )
    )


def _assign_groups(turns: DataFrame, group_bytes: int) -> DataFrame:
    """Assign each ``conversation`` a ``group``: by first turn, or by bucket under its longest oversized prefix.

    Buckets are keyed on the next turn, so a small enough branch is not split. Only hashes and sizes are shuffled.
    """
    role = null_to_empty("role")
    text = null_to_empty("text")
    window = Window.partitionBy("conversation")
    size = F.octet_length(F.concat(role, text)) + 2 * _BYTES_PER_TOKEN
    hashed = turns.select(
        _conversation_key(),
        "turn",
        F.xxhash64(role, text).alias("step"),
        size.alias("size"),
    )
    ordered_window = window.orderBy(F.asc_nulls_last("turn"), "step")
    window_columns = {
        "depth": F.row_number().over(ordered_window),
        "branch": F.coalesce(
            F.lead("step").over(ordered_window), F.xxhash64("conversation")
        ),
        "size": F.sum("size").over(window),
    }
    prefix_hash = F.bit_xor(F.xxhash64("depth", "step")).over(
        cumulative_window(["conversation"], "depth")
    )
    prefixes = checkpoint(
        hashed.withColumns(window_columns).withColumn("prefix", prefix_hash)
    )
    oversized = (
        prefixes.groupBy("prefix")
        .agg(F.ceil(F.sum("size") / group_bytes).alias("buckets"))
        .where("buckets > 1")
    )
    group = F.hex(F.xxhash64("prefix", F.pmod("branch", "buckets")))
    candidates = join_skewed(
        prefixes, oversized, "prefix", spread="conversation"
    ).where("depth = 1 OR buckets IS NOT NULL")
    return candidates.groupBy("conversation").agg(
        F.max_by(group, "depth").alias("group")
    )


def build_conversation_trees(
    turns: DataFrame,
    tokenizer: BpeTokenizer,
    max_tokens: int = MAX_TOKENS,
    loss_roles: Collection[str] = LOSS_ROLES,
) -> DataFrame:
    """Format ``turns`` (conv_id, turn, role, text) as one row per prefix tree.

    A tree has ``token_ids``, ``position_ids`` and a ``loss_mask`` over the text of the ``loss_roles``. Each of its
    ``nodes`` is a turn: a token range, the number of ``conversations`` that share it (its loss weight), and the
    ``ancestors`` it attends to. The ``conversations`` column gives each conversation's last node. A tree has at most
    ``max_tokens``, except that a longer conversation is never split. Markers are added as special tokens with new ids.

    A null text or role is treated as empty. Turns are ordered by number (nulls last), then role, then text; duplicate
    rows become repeated turns. Rows with a null ``conv_id`` form one conversation. Like any row, a conversation must
    fit in a task's memory. Other columns are ignored, and empty input produces no trees.
    """
    tokenizer, schema = tokenizer.with_special_tokens(MARKERS), to_arrow_schema(
        StructType.fromDDL(_TREE_SCHEMA)
    )

    def build_tree_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        trees, n_tokens = [], 0
        for tree in _build_trees(_encode_conversations(batches, tokenizer), max_tokens):
            trees.append(tree)
            n_tokens += len(tree["token_ids"])
            if n_tokens >= _TOKENS_PER_BATCH:
                yield pa.RecordBatch.from_pylist(trees, schema)
                trees, n_tokens = [], 0
        yield pa.RecordBatch.from_pylist(trees, schema)

    conversations = _assemble_conversations(
        turns, _assign_groups(turns, max_tokens * _BYTES_PER_TOKEN), loss_roles
    )
    return conversations.sortWithinPartitions("group", "turns", "conv_id").mapInArrow(
        build_tree_batches, _TREE_SCHEMA
    )


def decode_conversations(trees: DataFrame, tokenizer: BpeTokenizer) -> DataFrame:
    """Decode each conversation as the model sees it, from the tokens that its last turn attends to.

    Returns ``conv_id``, ``tree_id``, the ``formatted`` text, its parsed ``turns`` and the unescaped ``loss_text``.
    """
    tokenizer = tokenizer.with_special_tokens(MARKERS)

    def get_attended_tokens(conversation: Column) -> Column:
        node = F.col("nodes")[conversation.last_node]
        path = F.array_append(
            node.ancestors, F.struct(node.start.alias("start"), node.end.alias("end"))
        )
        token_ids, mask = (
            F.flatten(
                F.transform(
                    path,
                    lambda span: F.slice(name, span.start + 1, span.end - span.start),
                )
            )
            for name in ("token_ids", "loss_mask")
        )
        return F.struct(
            conversation.conv_id.alias("conv_id"),
            token_ids.alias("token_ids"),
            mask.alias("mask"),
        )

    attended_tokens = trees.select(
        "tree_id", F.inline(F.transform("conversations", get_attended_tokens))
    )
    loss_token_ids = F.filter("token_ids", lambda _, i: F.col("mask")[i])
    decoded = attended_tokens.select(
        "conv_id",
        "tree_id",
        tokenizer.decode("token_ids").alias("formatted"),
        unescape(tokenizer.decode(loss_token_ids)).alias("loss_text"),
    )
    return decoded.withColumn("turns", parse_turns("formatted"))
