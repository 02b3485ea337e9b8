"""Conversations as token ids for training, assembled turn by turn, with a mask of what to learn.

A turn reads `<|im_start|>role\\ntext<|im_end|>\\n`. Role and text are encoded on their own and the
markers are reserved ids put between them, so no text can ever form a marker. Control strings inside
texts get a backslash after their first character, which `read_turns` takes away again.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from pulsegrid.llm.tokens import BATCH_CHARS, load_tokenizer, byte_encoder, share_file
from pulsegrid.session import Staging

START, END = "<|im_start|>", "<|im_end|>"
LEARNED = ("assistant",)
TURNS = "conv_id long, part long, turn_in_part long, start_in_part long, ids array<int>, mask array<boolean>"


class Template:
    """The reserved ids of a tokenizer, and the escape of control strings."""

    def __init__(self, tokenizer: Tokenizer):
        size = tokenizer.get_vocab_size()
        self.start, self.end = (tokenizer.token_to_id(s) or size + i for i, s in enumerate((START, END)))
        self.new_line = tokenizer.encode("\n", add_special_tokens=False).ids
        control = {START, END, *(t.content for t in tokenizer.get_added_tokens_decoder().values())}
        self.plain, self.escaped = (re.compile("|".join(re.escape(s[0]) + slashes + re.escape(s[1:]) for s in sorted(control)))
                                    for slashes in (r"\\*", r"\\+"))

    def escape(self, text: str) -> str:
        """`text` with one backslash more in each control string, with or without some already."""
        return self.plain.sub(lambda m: m[0][0] + "\\" + m[0][1:], text)

    def unescape(self, text: str) -> str:
        """What `escape` was given."""
        return self.escaped.sub(lambda m: m[0][0] + m[0][2:], text)

    def escape_role(self, role: str) -> str:
        """A role on one line."""
        return self.escape(role.replace("\\", "\\\\").replace("\n", "\\n"))

    def unescape_role(self, role: str) -> str:
        return re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], self.unescape(role))


def mask_of(lengths: np.ndarray, learned: np.ndarray) -> np.ndarray:
    """One flag a token: whether its segment is learned. Both ends of a segment come from prefix sums."""
    ends = np.cumsum(lengths)
    edges = np.zeros(int(ends[-1]) + 1 if len(ends) else 1, dtype=np.int32)
    np.add.at(edges, (ends - lengths)[learned], 1)
    np.add.at(edges, ends[learned], -1)
    return np.cumsum(edges[:-1]).astype(bool)


def _assembler(name: str, learned: tuple[str, ...]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, template = byte_encoder(name), Template(load_tokenizer(name))
        start, end, line = ([template.start], [template.end], template.new_line)
        marks = [np.array(x, "<u4").tobytes() for x in (start, line, end + line)]
        part, current, turn, before = TaskContext.get().partitionId(), object(), 0, 0
        for batch in batches:
            rows = list(zip(*(batch.column(c).to_pylist() for c in ("conv_id", "role", "text")), strict=True))
            while rows:
                taken, size = 0, 0
                while taken < len(rows) and size < BATCH_CHARS:
                    size += len(rows[taken][2] or "") + 1
                    taken += 1
                some, rows = rows[:taken], rows[taken:]
                roles = encoder.encode([template.escape_role(r or "") for _, r, _ in some])
                texts = encoder.encode([template.escape(t or "") for _, _, t in some])
                segments = [s for r, t in zip(roles, texts, strict=True) for s in (marks[0], r, marks[1], t, marks[2])]
                lengths = np.array([len(s) // 4 for s in segments])
                flags = np.zeros(len(segments), bool)
                flags[3::5] = [r in learned for _, r, _ in some]
                ends = np.append(0, np.cumsum(lengths)[4::5]).astype(np.int32)
                turns, starts = [], []
                for i, (conv, _, _) in enumerate(some):
                    if conv != current:
                        current, turn, before = conv, 0, 0
                    turns.append(turn)
                    starts.append(before)
                    turn, before = turn + 1, before + int(ends[i + 1] - ends[i])
                yield pa.RecordBatch.from_arrays(
                    [pa.array([c for c, _, _ in some], pa.int64()), pa.array([part] * taken, pa.int64()),
                     pa.array(turns, pa.int64()), pa.array(starts, pa.int64()),
                     pa.ListArray.from_arrays(ends, pa.array(np.frombuffer(b"".join(segments), "<i4"))),
                     pa.ListArray.from_arrays(ends, pa.array(mask_of(lengths, flags)))],
                    names=[c.split()[0] for c in TURNS.split(", ")])

    return run


def format_conversations(spark: SparkSession, turns: DataFrame, tokenizer_file: str, learned: tuple[str, ...] = LEARNED) -> DataFrame:
    """`turns` (conv_id, turn, role, text) as conv_id, turn_no, start, ids and mask, one row a turn.

    `start` counts the conversation's tokens before the turn, so ids in order of turn_no are the whole
    conversation. `mask` marks the text of turns whose role is in `learned`. The tokenizer is byte-level.

    Rows go by turn, nulls first; those of equal turn by role, then by the start of the text, and repeated
    rows are turns of their own. A null role or text is empty. Rows without conv_id are one conversation.
    No rows give none, and other columns are ignored. Turns are dealt to tasks by range, so one conversation
    may spread over many; only the totals of each task's last conversation are summed in one place.
    """
    name, staging = share_file(spark, tokenizer_file), Staging(spark, "chat")
    order = ["conv_id", "turn", "role", "head", "tie"]  # texts may be long, and range splits are sampled to the driver
    rows = turns.select(F.col("conv_id").cast("long").alias("conv_id"), "turn", "role", "text",
                        F.substring("text", 1, 64).alias("head"), F.xxhash64("text").alias("tie"))
    parts = staging.write(rows.repartitionByRange(*order).sortWithinPartitions(*order).select("conv_id", "role", "text")
                          .mapInArrow(_assembler(name, learned), TURNS), "turns")
    # A conversation that goes on in a later part was the last of the part before.
    last = F.max(F.struct("conv_id", F.col("turn_in_part") + 1, F.col("start_in_part") + F.size("ids"))).alias("last")
    ends = parts.groupBy("part").agg(F.min(F.struct("conv_id")).alias("first"), last).selectExpr(
        "part", "first.conv_id first", "last.conv_id conv", "last.col2 turns", "last.col3 tokens")
    same = Window.partitionBy("conv").orderBy("part").rowsBetween(Window.unboundedPreceding, 0)
    before = Window.orderBy("part")  # one row a part
    carried = (ends.withColumns({"turns": F.sum("turns").over(same), "tokens": F.sum("tokens").over(same)})
               .withColumns({"conv": F.lag("conv").over(before), "turns": F.lag("turns").over(before), "tokens": F.lag("tokens").over(before)})
               .where("turns is not null and conv <=> first").select("part", "first", "turns", "tokens"))
    return (parts.join(F.broadcast(carried.withColumnRenamed("part", "to")), F.expr("part = to and conv_id <=> first"), "left")
            .select("conv_id", (F.col("turn_in_part") + F.coalesce("turns", F.lit(0))).alias("turn_no"),
                    (F.col("start_in_part") + F.coalesce("tokens", F.lit(0))).alias("start"), "ids", "mask"))


def _reader(name: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = load_tokenizer(name)
        template = Template(tokenizer)
        line = template.new_line[0]

        def text_of(ids: np.ndarray) -> str:
            return tokenizer.decode(ids.tolist(), skip_special_tokens=False)

        for batch in batches:
            roles, texts, learned, chars = [], [], [], []
            for ids, mask in zip(batch.column("ids"), batch.column("mask"), strict=True):
                ids, mask = ids.values.to_numpy(), mask.values.to_numpy(zero_copy_only=False)
                if ids[0] != template.start or ids[-2] != template.end or ids[-1] != line:
                    raise ValueError("a turn lacks its markers")
                head = int(np.argmax(ids == line))
                role, text = text_of(ids[1:head]), text_of(ids[head + 1 : -2])
                roles.append(template.unescape_role(role))
                texts.append(template.unescape(text))
                learned.append(template.unescape(text_of(ids[mask])))
                chars.append(len(START) + len(role) + 1 + len(text) + len(END) + 1)
            yield pa.RecordBatch.from_arrays(
                [batch.column("conv_id"), batch.column("turn_no"), pa.array(roles, pa.string()), pa.array(texts, pa.string()),
                 pa.array(learned, pa.string()), pa.array(chars, pa.int64())],
                names=["conv_id", "turn_no", "role", "text", "learned", "formatted_chars"])

    return run


def read_turns(spark: SparkSession, formatted: DataFrame, tokenizer_file: str) -> DataFrame:
    """The turns in the ids of `format_conversations`: conv_id, turn_no, role, text, learned, formatted_chars.

    `learned` is the text under the mask, `formatted_chars` the characters of the turn with markers and escapes.
    """
    return formatted.select("conv_id", "turn_no", "ids", "mask").mapInArrow(
        _reader(share_file(spark, tokenizer_file)),
        "conv_id long, turn_no long, role string, text string, learned string, formatted_chars long")
