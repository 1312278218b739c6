"""Chat formatting: conversations become training texts with a loss mask.

Each turn is written as ``<|im_start|>role<|im_sep|>text<|im_end|>``. Control
strings inside roles and texts are escaped with a backslash after their first
character, which reading back undoes exactly. The bytes of a batch are laid
out at once: segment lengths give offsets, offsets give the place of every
byte, and one indexed copy fills the buffer of the resulting Arrow column.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlake.llm.textbytes import utf8

TURN, SEPARATOR, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>"
#: What tokenizers read as control tokens: those of this template and of other common ones.
CONTROL = (TURN, SEPARATOR, END, "<|endoftext|>", "<s>", "</s>", "[INST]", "[/INST]")
#: A conversation longer than this continues in further parts.
PART_BYTES = 8 << 20

_REST = "|".join(re.escape(c[1:]) for c in CONTROL)
_ESCAPE = rf"([<\[])(\\*(?:{_REST}))"
_UNESCAPE = re.compile(rf"([<\[])\\(\\*(?:{_REST}))")
_TURNS = re.compile(f"{re.escape(TURN)}(.*?){re.escape(SEPARATOR)}(.*?){re.escape(END)}", re.DOTALL)
_LOSS = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))


def unescape(text: str) -> str:
    """The text as it was before formatting."""
    return _UNESCAPE.sub(r"\1\2", text)


def _assemble(rows: pa.Table, speaker: str, first_part: int) -> pa.RecordBatch:
    """One formatted text per conversation; rows of a conversation stand together."""
    conv = rows.column("conv_id").combine_chunks()
    known = pc.fill_null(conv, -(1 << 63)).to_numpy()
    firsts = np.flatnonzero(np.concatenate([[True], np.diff(known) != 0]))
    escaped = [
        pc.replace_substring_regex(rows.column(c).combine_chunks(), pattern=_ESCAPE, replacement=r"\1\\\2") for c in ("role", "text")
    ]
    (roles, role_at), (texts, text_at) = (utf8(c) for c in escaped)
    fixed = np.frombuffer((TURN + SEPARATOR + END).encode(), np.uint8)
    source = np.concatenate([fixed, roles, texts])
    n, texts_from = len(rows), len(fixed) + len(roles)
    # five segments a row: where each comes from and how long it is
    start, size = np.empty((n, 5), np.int64), np.empty((n, 5), np.int64)
    for i, (at, length) in enumerate(((0, len(TURN)), (len(TURN), len(SEPARATOR)), (len(TURN + SEPARATOR), len(END)))):
        start[:, 2 * i], size[:, 2 * i] = at, length
    start[:, 1], size[:, 1] = len(fixed) + role_at[:-1], np.diff(role_at)
    start[:, 3], size[:, 3] = texts_from + text_at[:-1], np.diff(text_at)
    end = np.cumsum(size.ravel())
    index = np.arange(end[-1]) + np.repeat(start.ravel() - (end - size.ravel()), size.ravel())
    out = source[index]
    offsets = np.append((end - size.ravel()).reshape(n, 5)[firsts, 0], end[-1])
    column = pa.LargeStringArray.from_buffers(len(firsts), pa.py_buffer(offsets), pa.py_buffer(out)).cast(pa.string())

    answers = np.flatnonzero(pc.equal(rows.column("role"), speaker).to_numpy())
    owner = np.searchsorted(firsts, answers, "right") - 1
    stop = end.reshape(n, 5)[answers, 3] - offsets[owner]
    spans = pa.StructArray.from_arrays([pa.array(stop - size[answers, 3]), pa.array(stop)], ["start", "end"])
    loss_at = pa.array(np.searchsorted(owner, np.arange(len(firsts) + 1)), pa.int32())
    parts = pa.array(np.arange(first_part, first_part + len(firsts)), pa.int64())
    loss = pa.ListArray.from_arrays(loss_at, spans).cast(_LOSS)
    return pa.RecordBatch.from_arrays([conv.take(pa.array(firsts)), parts, column, loss], ["conv_id", "part", "formatted", "loss"])


def format_conversations(conversations: DataFrame, speaker: str = "assistant") -> DataFrame:
    """Training texts for rows of (conv_id, turn, role, text), turns in order.

    Returns ``conv_id``, ``part``, ``formatted`` and ``loss``: the byte ranges of the
    speaker's texts, on which a model is trained. A conversation is one row;
    where it is very long or crosses tasks it continues in further rows,
    ordered by ``part``. Null roles and texts are empty, rows with the same turn are ordered
    by role and text, repeated rows stay, and null is a conversation of its own.
    """
    names = ["role", "text"]
    rows = conversations.select(F.col("conv_id").cast("long").alias("conv_id"), "turn", *[F.coalesce(c, F.lit("")).alias(c) for c in names])
    rows = rows.repartitionByRange("conv_id", "turn").sortWithinPartitions("conv_id", "turn", *names).drop("turn")

    def assemble(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, held = TaskContext.get().partitionId() << 32, None
        for batch in batches:
            if not len(batch):
                continue
            new = pa.Table.from_batches([batch])
            held = pa.concat_tables([held, new]) if held is not None else new
            known = pc.fill_null(held.column("conv_id"), -(1 << 63)).to_numpy()
            ready = int(np.searchsorted(known, known[-1]))  # the last conversation may go on
            if held.slice(ready).nbytes > PART_BYTES:
                ready = len(held)
            if ready:
                yield (out := _assemble(held.slice(0, ready), speaker, part))
                part, held = part + len(out), held.slice(ready) if ready < len(held) else None
        if held is not None:
            yield _assemble(held, speaker, part)

    return rows.mapInArrow(assemble, "conv_id long, part long, formatted string, loss array<struct<start:long,end:long>>")


def read_back(formatted: DataFrame) -> DataFrame:
    """Digests of the turns and of the text under the loss mask, read from the formatted texts.

    One row per conversation: ``n_turns``, ``turns_sha256`` (role, line feed, text,
    line feed for every turn), ``loss_chars`` and ``loss_sha256`` (the trained text,
    unescaped) and ``formatted_chars``. Parts are streamed, so a conversation of any length
    takes little memory.
    """
    rows = formatted.repartition("conv_id").sortWithinPartitions("conv_id", "part")

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, done = None, []
        for batch in batches:
            for conv, text, loss in zip(*(batch.column(c).to_pylist() for c in (0, 2, 3)), strict=True):
                if now is None or now[0] != conv:
                    done += [now] if now else []
                    now = [conv, 0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                for role, said in _TURNS.findall(text):
                    now[1] += 1
                    now[2].update(f"{unescape(role)}\n{unescape(said)}\n".encode())
                data = text.encode()
                for span in loss:
                    trained = unescape(data[span["start"] : span["end"]].decode())
                    now[3] += len(trained)
                    now[4].update(trained.encode())
                now[5] += len(text)
            yield _digest_rows(done)
            done = []
        yield _digest_rows([now] if now else [])

    kinds = "n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    return rows.mapInArrow(digest, f"conv_id long, {kinds}")


def _digest_rows(found: list[list]) -> pa.RecordBatch:
    rows = [(c, n, t.hexdigest(), m, x.hexdigest(), f) for c, n, t, m, x, f in found]
    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
    types = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
    return pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], t) for i, t in enumerate(types)], names)
