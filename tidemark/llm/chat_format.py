"""Conversations as training text, with the parts that a model learns to produce."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.chat_template import ChatTemplate, Output, Turn, lines_again, unescape

CHAT_FORMAT = """
{%- for turn in turns -%}
    <|im_start|>{{ turn.role | one_line | escape ~ '\\n' }}
    {%- if turn.role == 'assistant' -%}
        {%- generation -%}{{ turn.text | escape }}{%- endgeneration -%}
    {%- else -%}
        {{ turn.text | escape }}
    {%- endif -%}
    {{ '<|im_end|>\\n' }}
{%- endfor -%}
"""
TURN_FORMAT = re.compile(r"<\|im_start\|>(.*?)\n(.*?)<\|im_end\|>\n", re.S)

PART_TURNS = 1_024  # numbers of turns that one task may have to render in a row
PART_CHARS = 8 << 20
BATCH_CHARS = 16 << 20

FORMATTED = "first_turn long, begins boolean, ends boolean, text string, trained array<struct<start:long,length:long>>"
SPANS = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64())]))


def format_conversations(conversations: DataFrame, template: str = CHAT_FORMAT) -> DataFrame:
    """Conversations rendered by a template (see chat_template).

    `conversations` has conv_id, turn, role and text; other columns are ignored. Returns
    conv_id, text and `trained`, the start and length in code points of every part of the text
    inside a generation tag. A conversation is one row with begins and ends true. Only one
    whose turn numbers span more than PART_TURNS, or that has more than PART_CHARS characters,
    comes in several rows, which join in the order of first_turn, the number of turns before;
    so no conversation is too long for a task.

    Turns go by number, null first, and those with equal numbers by role and text. Null roles
    and texts count as empty, every repeated row as a turn, and rows without a conv_id
    together as one conversation.
    """
    ChatTemplate(template)  # a wrong template fails here rather than in a task
    id_type = conversations.schema["conv_id"].dataType
    turns = conversations.select(
        "conv_id", F.floor(F.col("turn") / PART_TURNS).alias("part"), "turn",
        F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"),
    )
    sizes = turns.groupBy("conv_id", "part").agg(F.count(F.lit(1)).alias("n"))
    parts, whole = Window.partitionBy("conv_id").orderBy("part"), Window.partitionBy("conv_id")
    # A row with the place of each part travels ahead of its turns, which saves joining them.
    heads = sizes.select("conv_id", "part", (F.sum("n").over(parts) - F.col("n")).alias("before"), F.sum("n").over(whole).alias("length"))
    rows = heads.unionByName(turns, allowMissingColumns=True).repartition("conv_id", "part")
    rows = rows.sortWithinPartitions("conv_id", "part", F.col("length").isNull(), "turn", "role", "text")
    arrow_id = rows.select("conv_id").limit(0).toArrow().schema.field(0).type

    def rendered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chat = ChatTemplate(template)
        done: list[tuple] = []
        size = index = length = first = 0
        out, name = Output(), None

        def finish() -> None:
            nonlocal out, first, size
            if out.parts or index > first:
                spans = [{"start": a, "length": n} for a, n in out.trained]
                done.append((name, first, first == 0, index == length, "".join(out.parts), spans))
                size += out.size
            out, first = Output(), index

        def batch_of_done() -> pa.RecordBatch:
            types = [arrow_id, pa.int64(), pa.bool_(), pa.bool_(), pa.string(), SPANS]
            columns = [pa.array(c, t) for c, t in zip(zip(*done), types)]
            return pa.RecordBatch.from_arrays(columns, ["conv_id", "first_turn", "begins", "ends", "text", "trained"])

        for batch in batches:
            columns = [batch.column(c).to_pylist() for c in ("conv_id", "before", "length", "role", "text")]
            for conv_id, before, of, role, text in zip(*columns):
                if of is not None:
                    finish()
                    name, index, first, length = conv_id, before, before, of
                    continue
                index += 1
                chat.render(Turn(role, text, index, length), out)
                if out.size > PART_CHARS:
                    finish()
                if size > BATCH_CHARS:
                    yield batch_of_done()
                    done, size = [], 0
        finish()
        if done:
            yield batch_of_done()

    return rows.select("conv_id", "before", "length", "role", "text").mapInArrow(rendered, f"conv_id {id_type.simpleString()}, {FORMATTED}")


def read_turns(text: str) -> list[tuple[str, str]]:
    """(role, text) of every turn in text rendered by CHAT_FORMAT."""
    return [(lines_again(unescape(role)), unescape(said)) for role, said in TURN_FORMAT.findall(text)]


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """What conversations in CHAT_FORMAT give back, as checksums to verify a data set with.

    Returns conv_id, n_turns, turns_sha256 (of each turn's role and text, each followed by a
    line break), loss_chars and loss_sha256 (the text that a model is trained on) and
    formatted_chars. Rows that hold a whole conversation are read where they are; the text of
    longer ones passes through one task per conversation, as a checksum needs, in pieces.
    """
    id_type = formatted.schema["conv_id"].dataType.simpleString()
    arrow_id = formatted.select("conv_id").limit(0).toArrow().schema.field(0).type
    digests = "n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
    kinds = [arrow_id, pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for row in batch.to_pylist():
                text, turns = row["text"], read_turns(row["text"])
                said = "".join(f"{role}\n{words}\n" for role, words in turns).encode()
                learned = "".join(unescape(text[s["start"] : s["start"] + s["length"]]) for s in row["trained"])
                whole = row["begins"] and row["ends"]
                hashes = [hashlib.sha256(t).hexdigest() if whole else None for t in (said, learned.encode())]
                rest = (None, None) if whole else (said, learned.encode())
                rows.append((row["conv_id"], len(turns), hashes[0], len(learned), hashes[1], len(text), row["first_turn"], *rest))
            columns = [pa.array(c, t) for c, t in zip(zip(*rows), [*kinds, pa.int64(), pa.binary(), pa.binary()])]
            if rows:
                yield pa.RecordBatch.from_arrays(columns, [*names, "first_turn", "said", "learned"])

    def joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        open_id, totals, hashes = None, None, None

        def close() -> list[tuple]:
            return [(open_id, totals[0], hashes[0].hexdigest(), totals[1], hashes[1].hexdigest(), totals[2])] if totals else []

        for batch in batches:
            rows = []
            for conv_id, n, turns, chars, loss, size, _, said, learned in zip(*(c.to_pylist() for c in batch.columns)):
                if turns is not None:
                    rows.append((conv_id, n, turns, chars, loss, size))
                    continue
                if not totals or conv_id != open_id:
                    rows += close()
                    open_id, totals, hashes = conv_id, [0, 0, 0], (hashlib.sha256(), hashlib.sha256())
                totals = [a + b for a, b in zip(totals, (n, chars, size))]
                hashes[0].update(said)
                hashes[1].update(learned)
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), kinds)], names)
        if totals:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*close()), kinds)], names)

    rows = formatted.mapInArrow(read, f"conv_id {id_type}, {digests}, first_turn long, said binary, learned binary")
    return rows.repartition("conv_id").sortWithinPartitions("conv_id", "first_turn").mapInArrow(joined, f"conv_id {id_type}, {digests}")
