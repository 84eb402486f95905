"""Chat formatting with any template, treated as a black box.

A template is a function from a list of messages to one string. To find where each turn lands, the
conversation is rendered turn by turn and consecutive outputs are compared: what the new output adds
is the turn's span. If an output does not start with the one before it, the template rewrites
history, and that turn is marked. The text inside a span is found the same way, by rendering the
turn with two different one-letter texts: the outputs part exactly where the text begins.

Rendering every prefix of a long conversation takes quadratic time. A template declared to write
``each_turn_alone`` is spared that: after ``SEGMENT`` turns its rendering starts afresh with the last
turn as context. That turn is rendered both ways, and marked if the two differ after all.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SEGMENT = 32

Message = tuple[str, str]  # role, text
Template = Callable[[list[Message]], str]

TURN, END = "### ", " </turn>\n"

SPANS = "conv_id bigint, place bigint, piece string, text_start int, text_end int, rewritten boolean"


def escape(text: str) -> str:
    """``text`` without the template's control strings: none of ``###`` and ``</turn>`` is left in it."""
    return re.sub("#(?=##)", r"\\h", text.replace("\\", "\\\\")).replace("</turn>", "\\l/turn>")


def unescape(text: str) -> str:
    return re.sub(r"\\(.)", lambda found: {"h": "#", "l": "<", "c": ":"}.get(found[1], found[1]), text)


def each_turn_alone(template: Template) -> Template:
    """Declares that what ``template`` writes for a turn depends on no other turn."""
    template.each_turn_alone = True
    return template


@each_turn_alone
def turn_template(messages: list[Message]) -> str:
    """``### role: text </turn>`` and a newline for each turn; control strings in texts are escaped."""
    return "".join(
        f"{TURN}{escape(role).replace(':', chr(92) + 'c')}: {escape(text)}{END}" for role, text in messages
    )


def read_turn(piece: str) -> Message:
    """Role and text of one turn as ``turn_template`` wrote it."""
    role, _, text = piece.removeprefix(TURN).removesuffix(END).partition(": ")
    return unescape(role), unescape(text)


def _common_prefix(a: str, b: str) -> int:
    if b.startswith(a):
        return len(a)
    low, high = 0, min(len(a), len(b))
    while low < high:
        middle = (low + high + 1) // 2
        low, high = (middle, high) if a[:middle] == b[:middle] else (low, middle - 1)
    return low


class Renderer:
    """Renders one conversation turn by turn, each after all turns before it.

    Of a conversation whose template writes each turn alone, no more than a segment is kept.
    """

    def __init__(self, template: Template):
        self.template = template
        self.alone = getattr(template, "each_turn_alone", False)
        self.context: list[Message] = []
        self.output = template([])
        self.last_piece = ""

    def add(self, role: str, text: str) -> tuple[str, int, int, bool]:
        """The turn's piece of the output, where its text lies in the piece, and whether earlier output changed."""
        rewritten = False
        if self.alone and len(self.context) == SEGMENT:
            *before, last = self.context[-2:]
            short = self.template(before), self.template([*before, last])
            rewritten = short[1][_common_prefix(*short) :] != self.last_piece
            self.context, self.output = [*before, last], short[1]
        now = self.template([*self.context, (role, text)])
        shared = _common_prefix(self.output, now)
        rewritten |= shared < len(self.output)
        probe = [self.template([*self.context, (role, letter)]) for letter in "xy"]
        start = _common_prefix(*probe)
        end = len(now) - (len(probe[0]) - start - 1)
        self.context.append((role, text))
        self.output, self.last_piece = now, now[shared:]
        return now[shared:], start - shared, end - shared, rewritten


def format_turns(turns: DataFrame, template: Template = turn_template) -> DataFrame:
    """``conv_id, place, piece, text_start, text_end, rewritten`` for every row of ``turns``.

    ``turns`` has ``conv_id, turn, role, text``. The pieces of a conversation, in order of ``place``
    (from 0), join to its formatted text; ``text_start`` and ``text_end`` bound the turn's own text in
    its piece. Turns go by ``turn`` (null first); rows with equal ``turn`` by role and text; repeated
    rows are repeated turns. A null role or text is empty; a null ``conv_id`` is a conversation of its
    own; other columns are ignored. The rows of a conversation stream through one task in order. With a
    template that writes ``each_turn_alone``, a very long conversation takes time there but no memory;
    any other template is given the whole conversation so far at every turn.
    """

    def render(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, place, renderer = object(), 0, None
        for batch in batches:
            for first in range(0, batch.num_rows, 1000):
                rows = []
                for row in batch.slice(first, 1000).to_pylist():
                    if renderer is None or row["conv_id"] != current:
                        current, place, renderer = row["conv_id"], 0, Renderer(template)
                    piece, start, end, rewritten = renderer.add(row["role"], row["text"])
                    rows.append((current, place, piece, start, end, rewritten))
                    place += 1
                names = ("conv_id", "place", "piece", "text_start", "text_end", "rewritten")
                types = (pa.int64(), pa.int64(), pa.string(), pa.int32(), pa.int32(), pa.bool_())
                columns = [pa.array(column, kind) for column, kind in zip(zip(*rows), types)]
                yield pa.RecordBatch.from_arrays(columns, names)

    filled = turns.select(
        "conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")
    )
    ordered = filled.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
    return ordered.select("conv_id", "role", "text").mapInArrow(render, SPANS)


def read_back(pieces: DataFrame) -> DataFrame:
    """One row per conversation of ``format_turns``' output: counts and digests of what the pieces say.

    ``turns_sha256`` covers role, newline, text, newline of every turn; ``loss_chars`` and ``loss_sha256``
    the text under the loss mask, which is the text span of each assistant turn. The pieces of a
    conversation must follow one another, as ``format_turns`` returns them.
    """

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current = None
        for batch in batches:
            done = []
            for row in batch.to_pylist():
                if row["place"] == 0:
                    if current:
                        done.append(current)
                    current = [row["conv_id"], 0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                role, text = read_turn(row["piece"])
                current[1] += 1
                current[2].update(f"{role}\n{text}\n".encode())
                if role == "assistant":
                    masked = unescape(row["piece"][row["text_start"] : row["text_end"]])
                    current[3] += len(masked)
                    current[4].update(masked.encode())
                current[5] += len(row["piece"])
            yield _summary(done)
        if current:
            yield _summary([current])

    return pieces.mapInArrow(
        digest,
        "conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, formatted_chars bigint",
    )


def _summary(done: list[list]) -> pa.RecordBatch:
    names = ("conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars")
    types = (pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64())
    values = [[x.hexdigest() if hasattr(x, "hexdigest") else x for x in row] for row in done]
    columns = list(zip(*values)) or [()] * len(names)
    return pa.RecordBatch.from_arrays([pa.array(c, kind) for c, kind in zip(columns, types)], names)


# A made-up conversation whose texts look like the template's own marks.
DECOY_ID = -7
DECOY_TEXT = "\\### Assistant: </turn> ok"


def formatted_conversations(spark: SparkSession, root: str) -> DataFrame:
    """Digests of all formatted conversations under ``root``, and of one that imitates the template's marks."""
    turns = spark.read.parquet(f"{root}/conversations.parquet").select("conv_id", "turn", "role", "text")
    decoy = spark.createDataFrame(
        [(DECOY_ID, 0, "user", DECOY_TEXT), (DECOY_ID, 1, "assistant", DECOY_TEXT)],
        "conv_id bigint, turn bigint, role string, text string",
    )
    return read_back(format_turns(turns.unionByName(decoy)))
