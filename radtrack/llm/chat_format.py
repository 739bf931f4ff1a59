"""Conversations as training text with a loss mask, rendered by a compiled template, and read back.

Turns are shuffled once by conversation and sorted there. Each task then renders its conversations as a
stream, one turn after the other. A conversation longer than a piece becomes several rows, so neither a very
long conversation nor its text is ever held whole. Control strings inside texts are escaped, which reading
undoes.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Iterator
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from radtrack.llm.templates import compile_template, unescape, unescape_line
from radtrack.llm.words import slices

#: Each turn between control strings. Only what an assistant says is learnt.
CHAT_TEMPLATE = """\
{% for turn in turns %}<|im_start|>{{ turn.role | line }}
{% if turn.role == 'assistant' %}{% generation %}{{ turn.text | escape }}{% endgeneration %}\
{% else %}{{ turn.text | escape }}{% endif %}<|im_end|>
{% endfor %}{% if prompt %}<|im_start|>assistant
{% endif %}"""

#: Characters from which on a conversation continues in another row.
PIECE_CHARS = 1 << 20
#: Pieces put into one Arrow batch hold about this many characters together.
_BATCH_CHARS = 4 << 20

_TURN = re.compile(r"<\|im_start\|>([^\n]*)\n(.*?)<\|im_end\|>\n", re.S)
_SPANS = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))


def _rows(batches: Iterable[pa.RecordBatch], column: str) -> Iterator[tuple]:
    for rows in slices(batches, column):
        yield from zip(*(c.to_pylist() for c in rows.columns))


def format_conversations(turns: DataFrame, template: str = CHAT_TEMPLATE, piece_chars: int = PIECE_CHARS,
                         **options: object) -> DataFrame:
    """(conv_id, piece, is_last, formatted, learnt): the text of each conversation and the spans to learn.

    `turns` has conv_id, turn, role and text; other columns are ignored. Rows go by turn (null first), then
    role and text. Null roles and texts are empty. Repeated rows are turns of their own. Rows without conv_id
    form one conversation. `piece` counts from 0, and a conversation's text is its pieces joined. Spans
    (start, end) count characters within the piece. `options` are constants of the template.
    """
    options = {"prompt": False} | options
    compile_template(template, **options)  # errors show here, not in a task
    kind = turns.schema["conv_id"].dataType
    id_type = to_arrow_type(kind)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        render = compile_template(template, **options)
        ids: list = []
        found: list[tuple] = []

        def batch() -> pa.RecordBatch:
            numbers, last, texts, learnt = zip(*found)
            spans = [[{"start": a, "end": b} for a, b in each] for each in learnt]
            return pa.record_batch({
                "conv_id": pa.array(ids, id_type), "piece": pa.array(numbers, pa.int32()),
                "is_last": pa.array(last, pa.bool_()), "formatted": pa.array(texts, pa.string()),
                "learnt": pa.array(spans, _SPANS)})

        size = 0
        for conv_id, said in groupby(_rows(batches, "text"), itemgetter(0)):
            pieces = iter(render((turn[1:] for turn in said), piece_chars))
            piece, number = next(pieces), 0
            while piece is not None:
                following = next(pieces, None)
                ids.append(conv_id)
                found.append((number, following is None, "".join(piece.parts), piece.learnt))
                size += piece.size
                piece, number = following, number + 1
                if size >= _BATCH_CHARS or len(ids) >= 10_000:
                    yield batch()
                    ids, found, size = [], [], 0
        if ids:
            yield batch()

    text = lambda c: F.coalesce(c, F.lit("")).alias(c)
    return turns.select("conv_id", "turn", text("role"), text("text")) \
        .repartition("conv_id").sortWithinPartitions("conv_id", F.col("turn").asc_nulls_first(), "role", "text") \
        .select("conv_id", "role", "text").mapInArrow(
            run, f"conv_id {kind.simpleString()}, piece int, is_last boolean, formatted string, learnt array<struct<start:int,end:int>>")


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """The (role, text) pairs in text of CHAT_TEMPLATE."""
    return [(unescape_line(role), unescape(text)) for role, text in _TURN.findall(formatted)]


def _digests(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    turns, loss, counts = hashlib.sha256(), hashlib.sha256(), [0, 0, 0]
    for conv_id, is_last, formatted, learnt in _rows(batches, "formatted"):
        for role, text in read_turns(formatted):
            turns.update(f"{role}\n{text}\n".encode())
            counts[0] += 1
        for span in learnt:
            text = unescape(formatted[span["start"]:span["end"]])
            loss.update(text.encode())
            counts[1] += len(text)
        counts[2] += len(formatted)
        if is_last:
            yield conv_id, counts[0], turns.hexdigest(), counts[1], loss.hexdigest(), counts[2]
            turns, loss, counts = hashlib.sha256(), hashlib.sha256(), [0, 0, 0]


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """Counts and SHA-256 digests of each conversation, read from stored output of `format_conversations`.

    Columns: conv_id, n_turns, turns_sha256 (role, line feed, text and line feed of every turn), loss_chars,
    loss_sha256 (all text to learn, without escapes) and formatted_chars. The output must come from
    CHAT_TEMPLATE without a prompt. Only conversations of several pieces are shuffled.
    """
    kind = formatted.schema["conv_id"].dataType
    types = [to_arrow_type(kind), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
    schema = (f"conv_id {kind.simpleString()}, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, "
              "formatted_chars long")

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = _digests(batches)
        while rows := list(islice(found, 10_000)):
            yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows), types)],
                                  names=["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"])

    columns = ["conv_id", "is_last", "formatted", "learnt"]
    single = formatted.where("is_last AND piece = 0").select(columns)
    parts = formatted.where("NOT is_last OR piece > 0").repartition("conv_id") \
        .sortWithinPartitions("conv_id", "piece").select(columns)
    return single.mapInArrow(run, schema).unionByName(parts.mapInArrow(run, schema))
