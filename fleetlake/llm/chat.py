"""Conversations as token sequences in which turns that several of them share occur once.

Conversations that begin with the same turns form a prefix tree.  A sequence holds the turns
of such trees depth-first.  Each turn's tokens carry the positions that they have in their
conversation, and may attend to the turns above them only, which are listed as token ranges.
Training on a sequence thus equals training on all its conversations one by one.

The template is ``<|im_start|>ROLE\\nTEXT<|im_end|>\\n``.  Both marks have ids of their own, just
past the vocabulary.  Where a role or text itself has ``<|``, a backslash is put in between (one
more if there are some already), so that no text can pass for a mark in the written form either.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlake.llm.storage import materialize
from fleetlake.llm.tokens import WordwiseEncoder, default_vocabulary, shared_encoder

#: A sequence ends with the conversation that brings it to this many tokens.
SEQUENCE_TOKENS = 65_536
TRAINED_ROLE = "assistant"

_START, _END, _LINE_END = "<|im_start|>", "<|im_end|>", "<|n|>"
_TURNS = "turns array<struct<start:int,end:int,loss_start:int,loss_end:int,above:array<struct<start:int,end:int>>>>"


def escape(text: str) -> str:
    """Put a backslash into each ``<|``, and one more where there are some."""
    return re.sub(r"<(\\*)\|", r"<\\\1|", text)


def unescape(text: str) -> str:
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


class _Sequence:
    """The turns of one sequence, and the conversations that end at them."""

    def __init__(self, encoder: WordwiseEncoder):
        self._marks = encoder.size, encoder.size + 1
        self._line_end = np.frombuffer(next(encoder.encode(["\n"])), "<u4")
        self.ids: list[np.ndarray] = []
        self.positions: list[np.ndarray] = []
        self.turns: list[dict] = []
        self.ends: list[dict] = []
        self.length = 0
        #: The turns of the last conversation: its role and text, number, and position after it.
        self._path: list[tuple[tuple[str, str], int, int]] = []

    def add(self, conversation: object, turns: list[tuple[tuple[str, str], bytes, bytes]]) -> None:
        """Add a conversation, given the ids of each turn's role and text, after what it shares with the last one."""
        shared = 0
        while shared < min(len(turns), len(self._path)) and turns[shared][0] == self._path[shared][0]:
            shared += 1
        del self._path[shared:]
        for turn, role, text in turns[shared:]:
            position = self._path[-1][2] if self._path else 0
            above = []
            if self._path:
                parent = self.turns[self._path[-1][1]]
                above = [*parent["above"], {"start": parent["start"], "end": parent["end"]}]
                if len(above) > 1 and above[-2]["end"] == above[-1]["start"]:
                    above[-2:] = [{"start": above[-2]["start"], "end": above[-1]["end"]}]
            head = np.append(np.uint32(self._marks[0]), np.frombuffer(role, "<u4"))
            body = np.frombuffer(text, "<u4")
            ids = np.concatenate((head, body, [self._marks[1]], self._line_end)).astype("<u4")
            first = self.length + len(head)
            trained = len(body) if turn[0] == TRAINED_ROLE else 0
            self.turns.append({"start": self.length, "end": self.length + len(ids), "loss_start": first, "loss_end": first + trained, "above": above})
            self._path.append((turn, len(self.turns) - 1, position + len(ids)))
            self.ids.append(ids)
            self.positions.append(np.arange(position, position + len(ids), dtype="<u4"))
            self.length += len(ids)
        self.ends.append({"conv_id": conversation, "turn": self._path[-1][1]})

    def row(self) -> dict:
        return {"ids": np.concatenate(self.ids).tobytes(), "positions": np.concatenate(self.positions).tobytes(), "turns": self.turns, "conversations": self.ends}


def _build(vocabulary: str, sequence_tokens: int, schema: pa.Schema):
    def turns(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        """``place, conv_id, turn, role ids, text ids``; equal texts of a batch are encoded once."""
        encoder = shared_encoder(vocabulary)
        for batch in batches:
            roles, texts = batch["role"].to_pylist(), batch["text"].to_pylist()
            known_roles, known_texts = list(dict.fromkeys(roles)), list(dict.fromkeys(texts))
            role_ids = dict(zip(known_roles, encoder.encode([escape(r).replace("\n", _LINE_END) + "\n" for r in known_roles]), strict=True))
            text_ids = dict(zip(known_texts, encoder.encode([escape(t) for t in known_texts]), strict=True))
            for place, conv_id, role, text in zip(batch["place"].to_pylist(), batch["conv_id"].to_pylist(), roles, texts, strict=True):
                yield place, conv_id, ((role, text), role_ids[role], text_ids[text])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequence = None
        for (_, conv_id), rows in groupby(turns(batches), key=lambda r: r[:2]):
            sequence = sequence or _Sequence(shared_encoder(vocabulary))
            sequence.add(conv_id, [r[2] for r in rows])
            if sequence.length >= sequence_tokens:
                yield pa.RecordBatch.from_pylist([sequence.row()], schema)
                sequence = None
        if sequence:
            yield pa.RecordBatch.from_pylist([sequence.row()], schema)

    return run


def format_conversations(conversations: DataFrame, vocabulary: str | None = None, sequence_tokens: int = SEQUENCE_TOKENS) -> DataFrame:
    """Merge ``conversations`` (``conv_id, turn, role, text``, a row for each turn) into sequences.

    Returns a row for each sequence: ``ids`` and ``positions`` of its tokens (little-endian
    unsigned 32-bit integers); its ``turns`` with their token range, the part of it to train on
    (texts of the assistant), and the ranges ``above`` that they attend to besides themselves;
    and the ``conversations`` with the number of their last turn in that list.

    A sequence repeats the turns above its first conversation, so that it can be used alone.
    Missing roles and texts count as empty ones, turns without a number come first, and turns
    that share a number follow each other by role and text; repeated rows are repeated turns.
    Rows without a ``conv_id`` form one conversation.  Other columns are ignored, and an empty
    table gives no sequence.
    """
    vocabulary = vocabulary or default_vocabulary()
    rows = conversations.select("conv_id", "turn", *[F.coalesce(F.col(name), F.lit("")).alias(name) for name in ("role", "text")])
    rows = rows.withColumn("hash", F.xxhash64("role", "text"))

    # Sorted by the hashes of their turns, conversations with a common beginning are neighbours.
    # Only these hashes are shuffled for it.
    paths = rows.groupBy("conv_id").agg(F.transform(F.sort_array(F.collect_list(F.struct("turn", "hash"))), lambda t: t["hash"]).alias("path"))
    order = paths.repartitionByRange("path", "conv_id").sortWithinPartitions("path", "conv_id")
    places = materialize(order.select(F.col("conv_id").alias("of"), F.monotonically_increasing_id().alias("place")))

    placed = rows.join(places, rows["conv_id"].eqNullSafe(places["of"])).select("place", "conv_id", "turn", "role", "text")
    ordered = placed.repartitionByRange("place").sortWithinPartitions("place", F.asc_nulls_first("turn"), "role", "text").select("place", "conv_id", "role", "text")
    conv_id = conversations.schema["conv_id"].dataType.simpleString()
    columns = f"ids binary, positions binary, {_TURNS}, conversations array<struct<conv_id:{conv_id},turn:int>>"
    span = [("start", pa.int32()), ("end", pa.int32())]
    turn = pa.struct([*span, ("loss_start", pa.int32()), ("loss_end", pa.int32()), ("above", pa.list_(pa.struct(span)))])
    end = pa.struct([("conv_id", conversations.select("conv_id").limit(0).toArrow().schema.field(0).type), ("turn", pa.int32())])
    schema = pa.schema([("ids", pa.binary()), ("positions", pa.binary()), ("turns", pa.list_(turn)), ("conversations", pa.list_(end))])
    return ordered.mapInArrow(_build(vocabulary, sequence_tokens, schema), columns)


def read_conversations(sequences: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """The conversations of ``format_conversations``, as the tokens that their last turn attends to tell them.

    Returns ``conv_id``, the ``turns`` (role and text), the written form as ``formatted`` and the
    text to train on as ``trained``.
    """
    vocabulary = vocabulary or default_vocabulary()
    conv_id = sequences.schema["conversations"].dataType.elementType["conv_id"].dataType.simpleString()

    def read_turn(encoder: WordwiseEncoder, ids: np.ndarray, turn: dict) -> tuple[dict, str, str]:
        inner = encoder.decode(ids[turn["start"] + 1 : np.flatnonzero(ids[turn["start"] : turn["end"]] == encoder.size + 1)[0] + turn["start"]])
        role, text = inner.split("\n", 1)
        trained = unescape(encoder.decode(ids[turn["loss_start"] : turn["loss_end"]]))
        return {"role": unescape(role.replace(_LINE_END, "\n")), "text": unescape(text)}, f"{_START}{inner}{_END}\n", trained

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = shared_encoder(vocabulary)
        for batch in batches:
            for ids, turns, ends in zip(batch["ids"].to_pylist(), batch["turns"].to_pylist(), batch["conversations"], strict=True):
                tokens = np.frombuffer(ids, "<u4")
                read = [read_turn(encoder, tokens, turn) for turn in turns]
                starts = [turn["start"] for turn in turns]
                rows = []
                for last in ends.values.field("turn").to_pylist():
                    seen = [*turns[last]["above"], turns[last]]
                    rows.append([turn for s in seen for turn in read[bisect_left(starts, s["start"]) : bisect_left(starts, s["end"])]])
                columns = [[[turn[0] for turn in row] for row in rows], *(["".join(turn[i] for turn in row) for row in rows] for i in (1, 2))]
                turn_type = pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))
                yield pa.RecordBatch.from_arrays(
                    [ends.values.field("conv_id"), pa.array(columns[0], turn_type), pa.array(columns[1], pa.string()), pa.array(columns[2], pa.string())],
                    names=["conv_id", "turns", "formatted", "trained"],
                )

    columns = f"conv_id {conv_id}, turns array<struct<role:string,text:string>>, formatted string, trained string"
    return sequences.select("ids", "turns", "conversations").mapInArrow(run, columns)


def round_trip(conversations: DataFrame) -> DataFrame:
    """What the sequences of these conversations give back, as lengths and SHA-256 digests."""
    read = read_conversations(format_conversations(conversations))
    told = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        "conv_id",
        F.size("turns").cast("bigint").alias("n_turns"),
        F.sha2(told, 256).alias("turns_sha256"),
        F.length("trained").cast("bigint").alias("loss_chars"),
        F.sha2("trained", 256).alias("loss_sha256"),
        F.length("formatted").cast("bigint").alias("formatted_chars"),
    )
