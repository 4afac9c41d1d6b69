"""Chat formatting as prefix trees.

Conversations that begin with the same turns are merged: a shared turn's tokens
are written once, depth first. Each turn is a node with its place in the token
stream, the position its first token has in a conversation, and the stretches
of ancestor tokens it may attend to besides its own earlier ones.

A turn reads ``### role: text </turn>`` and a line break. Control strings and
backslashes inside a text are escaped with a backslash, so formatted text can
always be read back.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from abonent.llm.frames import shuffle_partitions
from abonent.llm.packing import byte_encoder

TREE_TOKENS = 32_768  # a tree takes no further conversation once it has so many tokens
LEARNED = "assistant"  # the role whose texts are under the loss mask
_CONTROL = re.compile(r"\\|###|</turn>")
_ESCAPED = re.compile(r"\\(\\|###|</turn>|:)")
_TURN = re.compile(r"### ((?:\\(?:\\|###|</turn>|:)|[^\\:])*): (.*) </turn>\n", re.S)

_SPAN = pa.list_(pa.struct([("begin", pa.int32()), ("end", pa.int32())]))
_NODE = pa.struct(
    [("begin", pa.int32()), ("end", pa.int32()), ("parent", pa.int32()), ("position", pa.int32()),
     ("loss_begin", pa.int32()), ("loss_end", pa.int32()), ("attends", _SPAN)]
)
_TREE = pa.schema(
    [("tokens", pa.list_(pa.int32())), ("positions", pa.list_(pa.int32())), ("nodes", pa.list_(_NODE)),
     ("conversations", pa.list_(pa.struct([("conv_id", pa.int64()), ("leaf", pa.int32())])))]
)
_TREE_DDL = (
    "tokens array<int>, positions array<int>, nodes array<struct<begin:int,end:int,parent:int,position:int,"
    "loss_begin:int,loss_end:int,attends:array<struct<begin:int,end:int>>>>, conversations array<struct<conv_id:long,leaf:int>>"
)


def escape(text: str) -> str:
    """``text`` with its control strings and backslashes escaped."""
    return _CONTROL.sub(lambda m: "\\" + m[0], text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"\1", text)


def turn_parts(role: str, text: str) -> tuple[str, str, str]:
    """Opening, escaped text and closing of one formatted turn."""
    return f"### {escape(role).replace(':', chr(92) + ':')}: ", escape(text), " </turn>\n"


class _Tree:
    def __init__(self, encoder):
        self.encode = encoder.encode_ordinary
        self.tokens, self.positions, self.nodes, self.leaves = [], [], [], []
        self.path: list[tuple[tuple[str, str], int]] = []  # turns from the root to the last leaf

    def add(self, conv_id: int | None, turns: list[tuple[str, str]]) -> None:
        shared = 0
        while shared < min(len(self.path), len(turns)) and self.path[shared][0] == turns[shared]:
            shared += 1
        del self.path[shared:]
        for role, text in turns[shared:]:
            parent = self.path[-1][1] if self.path else -1
            above = self.nodes[parent] if self.path else None
            position = above["position"] + above["end"] - above["begin"] if above else 0
            attends = [dict(s) for s in above["attends"]] if above else []
            if above and attends and attends[-1]["end"] == above["begin"]:
                attends[-1]["end"] = above["end"]
            elif above:
                attends.append({"begin": above["begin"], "end": above["end"]})
            begin = len(self.tokens)
            opening, body, closing = map(self.encode, turn_parts(role, text))
            self.tokens += opening + body + closing
            first = begin + len(opening)
            learned = role == LEARNED
            node = {"begin": begin, "end": len(self.tokens), "parent": parent, "position": position, "attends": attends}
            node |= {"loss_begin": first, "loss_end": first + len(body) * learned}
            self.positions += range(position, position + node["end"] - begin)
            self.path.append(((role, text), len(self.nodes)))
            self.nodes.append(node)
        self.leaves.append({"conv_id": conv_id, "leaf": self.path[-1][1] if self.path else -1})

    def row(self) -> dict:
        return {"tokens": self.tokens, "positions": self.positions, "nodes": self.nodes, "conversations": self.leaves}


def format_conversations(conversations: DataFrame, ranks_file: str) -> DataFrame:
    """Token trees of all conversations (conv_id, turn, role, text).

    Turns are ordered by turn, then role and text, nulls first; repeated rows stay.
    A null role or text counts as empty, rows without a conv_id form one conversation.
    Conversations are dealt by their turns, so those that begin alike meet, while
    a beginning shared by very many is repeated once per tree. One conversation
    must fit in a row.
    """
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    grouped = conversations.groupBy(F.col("conv_id").cast("long").alias("conv_id")).agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    path = F.transform("turns", lambda t: F.xxhash64(t["role"], t["text"]))
    dealt = grouped.withColumn("path", path).repartitionByRange(shuffle_partitions(conversations), "path", "conv_id")
    ordered = dealt.sortWithinPartitions("path", "conv_id").select("conv_id", "turns.role", "turns.text")

    def grow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = byte_encoder(ranks_file)
        tree = _Tree(encoder)
        for batch in batches:
            for conv_id, roles, texts in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                tree.add(conv_id, list(zip(roles, texts, strict=True)))
                if len(tree.tokens) >= TREE_TOKENS:
                    yield pa.RecordBatch.from_pylist([tree.row()], schema=_TREE)
                    tree = _Tree(encoder)
        if tree.leaves:
            yield pa.RecordBatch.from_pylist([tree.row()], schema=_TREE)

    return ordered.mapInArrow(grow, _TREE_DDL)


def read_conversations(trees: DataFrame, ranks_file: str) -> DataFrame:
    """Read conversations back from their trees, as digests of their turns and of what the loss mask covers.

    Returns conv_id, n_turns, turns_sha256 (role, line break, text, line break per
    turn), loss_chars, loss_sha256 and formatted_chars.
    """
    schema = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    kinds = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
    names = [part.split()[0] for part in schema.split(", ")]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = byte_encoder(ranks_file)
        for batch in batches:
            for tree in (t for i in range(batch.num_rows) for t in batch.slice(i, 1).to_pylist()):
                tokens, turns, rows = tree["tokens"], [], []
                for node in tree["nodes"]:
                    formatted = encoder.decode_bytes(tokens[node["begin"] : node["end"]]).decode()
                    role, text = map(unescape, _TURN.fullmatch(formatted).groups())
                    loss = unescape(encoder.decode_bytes(tokens[node["loss_begin"] : node["loss_end"]]).decode())
                    turns.append((f"{role}\n{text}\n", loss, len(formatted)))
                for conversation in tree["conversations"]:
                    at, path = conversation["leaf"], []
                    while at >= 0:
                        path.append(turns[at])
                        at = tree["nodes"][at]["parent"]
                    path.reverse()
                    loss = "".join(t[1] for t in path)
                    digests = [hashlib.sha256("".join(x).encode()).hexdigest() for x in ([t[0] for t in path], loss)]
                    rows.append((conversation["conv_id"], len(path), digests[0], len(loss), digests[1], sum(t[2] for t in path)))
                columns = zip(*rows, strict=True)
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds, strict=True)], names)

    return trees.mapInArrow(read, schema)
