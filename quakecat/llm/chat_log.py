"""Conversations rebuilt from a log of events, and formatted for training.

A chat service logs what happened, not what the conversation came to: answers stream in as deltas, messages
are edited, answers are generated anew. Events are partitioned by conversation and sorted by their number,
and folding them in order leaves the final messages.

Folding a stretch of a log needs nothing of what lies before it: the result says which earlier turns are
void, and which texts go on. So a log that is too long for one task is cut anywhere, folded in parts, and
the parts are folded again.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quakecat.llm.chat_format import read_back, render, unescaped

#: Kinds of events. A delta adds text to a turn, or opens it. An edit replaces a turn's text. Regenerating voids a turn
#: and all later ones.
DELTA, EDIT, REGENERATE = "delta", "edit", "regenerate"
#: Characters of conversations that a worker gathers before it hands them on.
_AT_ONCE = 4 << 20


@dataclass
class _Message:
    role: str | None
    pieces: list[str]
    opens: bool = False  # whether it replaces what earlier events said


@dataclass
class Fold:
    """What a stretch of a conversation's log comes to."""

    void_from: int | None = None  # earlier events about this turn and later ones are void
    messages: dict[int, _Message] = field(default_factory=dict)

    def void(self, turn: int) -> None:
        self.void_from = turn if self.void_from is None else min(turn, self.void_from)
        for later in [t for t in self.messages if t >= turn]:
            del self.messages[later]

    def say(self, turn: int, role: str | None, pieces: list[str], opens: bool) -> None:
        known = self.messages.get(turn)
        if known is None:
            self.messages[turn] = _Message(role, pieces, opens)
            return
        known.role = known.role or role
        if opens:
            known.pieces, known.opens = pieces, True
        else:
            known.pieces += pieces

    def add(self, kind: str | None, turn: int, role: str | None, text: str | None) -> None:
        if kind == REGENERATE:
            self.void(turn)
        elif kind in (DELTA, EDIT):
            self.say(turn, role, [text or ""], kind == EDIT)

    def then(self, void_from: int | None, messages: list[dict]) -> None:
        """Go on with what a later stretch of the log came to."""
        if void_from is not None:
            self.void(void_from)
        for m in messages:
            self.say(m["turn"], m["role"], [m["text"]], m["opens"])

    def rows(self) -> list[dict]:
        return [
            {"turn": turn, "role": m.role, "text": "".join(m.pieces), "opens": m.opens} for turn, m in sorted(self.messages.items())
        ]


def _grouped(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[object, int | None, Fold]]:
    """Fold rows that are sorted by conversation and number, one conversation after the other."""
    now, first, last, fold, any_ = None, None, None, Fold(), False
    for batch in batches:
        for row in batch.to_pylist():
            if not any_ or row["conv"] != now:
                if any_:
                    yield now, first, fold
                now, first, last, fold, any_ = row["conv"], row["seq"], None, Fold(), True
            if "messages" in row:
                fold.then(row["void_from"], row["messages"])
            elif (row["seq"] is None or row["seq"] != last) and row["turn"] is not None:
                fold.add(row["kind"], row["turn"], row["role"], row["text"])
            last = row["seq"]
    if any_:
        yield now, first, fold


def _in_portions(rows: Iterator[tuple[dict, int]], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    held, chars = [], 0
    for row, size in rows:
        held.append(row)
        chars += size
        if chars > _AT_ONCE:
            yield pa.RecordBatch.from_pylist(held, schema)
            held, chars = [], 0
    yield pa.RecordBatch.from_pylist(held, schema)


def final_messages(log: DataFrame, conv_col: str = "conv_id") -> DataFrame:
    """The columns `conv_col` and messages, an array of (turn, role, text) in the order of turns.

    `log` has the columns seq (the event's number in its conversation), turn, kind, role and text; others
    are ignored. An event that was delivered again with its number counts once. Events without a turn or of
    an unknown kind change nothing; a null text is empty. A conversation whose turns are all void has no
    messages. Events without a conversation form one of their own. An empty log gives no rows.
    """
    events = log.select(F.col(conv_col).alias("conv"), "seq", F.col("turn").cast("long"), "kind", "role", "text")
    events = events.withColumn("seq", F.col("seq").cast("long"))
    conv = pa.field("conv", _arrow_type(events))

    def folded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        message = pa.struct([("turn", pa.int64()), ("role", pa.string()), ("text", pa.string()), ("opens", pa.bool_())])
        schema = pa.schema([conv, ("seq", pa.int64()), ("void_from", pa.int64()), ("messages", pa.list_(message))])

        def rows() -> Iterator[tuple[dict, int]]:
            for key, first, fold in _grouped(batches):
                messages = fold.rows()
                row = {"conv": key, "seq": first, "void_from": fold.void_from, "messages": messages}
                yield row, sum(len(m["text"]) for m in messages)

        yield from _in_portions(rows(), schema)

    kind = events.schema["conv"].dataType.simpleString()
    part = f"conv {kind}, seq long, void_from long, messages array<struct<turn:bigint,role:string,text:string,opens:boolean>>"
    # Ranges of (conversation, number) cut a long log over several tasks and leave others whole.
    cut = events.repartitionByRange("conv", "seq").sortWithinPartitions("conv", "seq", "turn", "kind", "text")
    parts = cut.mapInArrow(folded, part).repartition("conv").sortWithinPartitions("conv", "seq")
    whole = parts.mapInArrow(folded, part)
    return whole.select(
        F.col("conv").alias(conv_col),
        F.transform("messages", lambda m: F.struct(m["turn"].alias("turn"), m["role"].alias("role"), m["text"].alias("text"))).alias("messages"),
    )


def _arrow_type(events: DataFrame) -> pa.DataType:
    from pyspark.sql.pandas.types import to_arrow_type

    return to_arrow_type(events.schema["conv"].dataType)


def format_chats(conversations: DataFrame, conv_col: str = "conv_id", learn: tuple[str, ...] = ("assistant",)) -> DataFrame:
    """Conversations as training texts: the columns `conv_col`, formatted and loss_spans.

    `conversations` has an array `messages` of (turn, role, text). loss_spans lists where the texts to learn from
    stand in `formatted`, as (start, end) in code points: those of the roles in `learn`, without marks. A null role
    or text is empty, and a conversation without messages has an empty text.
    """
    rows = conversations.select(F.col(conv_col).alias("conv"), "messages")
    conv = pa.field("conv", _arrow_type(rows))

    def formatted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        span = pa.struct([("start", pa.int64()), ("end", pa.int64())])
        schema = pa.schema([conv, ("formatted", pa.string()), ("loss_spans", pa.list_(span))])

        def made() -> Iterator[tuple[dict, int]]:
            for batch in batches:
                for row in batch.to_pylist():
                    turns = [(m["role"] or "", m["text"] or "") for m in row["messages"] or []]
                    text, spans = render(turns)
                    learned = [{"start": s, "end": e} for (role, _), (s, e) in zip(turns, spans, strict=True) if role in learn]
                    yield {"conv": row["conv"], "formatted": text, "loss_spans": learned}, len(text)

        yield from _in_portions(made(), schema)

    kind = rows.schema["conv"].dataType.simpleString()
    made = rows.mapInArrow(formatted, f"conv {kind}, formatted string, loss_spans array<struct<start:bigint,end:bigint>>")
    return made.withColumnRenamed("conv", conv_col)


def chat_digests(formatted: DataFrame, conv_col: str = "conv_id") -> DataFrame:
    """What the training texts say when they are read back, to compare with the source.

    Columns: `conv_col`, n_turns, turns_sha256 (of role, line break, text, line break for each turn), loss_chars and
    loss_sha256 (of all texts under the loss spans, without escapes) and formatted_chars.
    """
    rows = formatted.select(F.col(conv_col).alias("conv"), "formatted", "loss_spans")
    kind = rows.schema["conv"].dataType.simpleString()
    names = ["n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]

    def digested(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for text, spans in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist(), strict=True):
                turns, learned = read_back(text), "".join(unescaped(text[s["start"] : s["end"]]) for s in spans)
                said = "".join(f"{t.role}\n{t.text}\n" for t in turns)
                digests = [hashlib.sha256(x.encode()).hexdigest() for x in (said, learned)]
                found.append((len(turns), digests[0], len(learned), digests[1], len(text)))
            kinds = [pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
            columns = [pa.array([row[n] for row in found], k) for n, k in enumerate(kinds)]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], ["conv", *names])

    made = rows.mapInArrow(digested, f"conv {kind}, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")
    return made.withColumnRenamed("conv", conv_col)
