"""Chat records of many layouts turned into canonical turns, and turns into marked training text.

The nested field paths of a record are hashed to its schema fingerprint, which
selects a declarative mapping.  A new layout is a new entry in ``LAYOUTS``, not
new code.  Turns are then formatted one by one: markers tell the roles apart,
and markers that occur inside a text are escaped, so that the text can be read
back exactly.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import sha256
from itertools import chain, combinations

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Layout:
    """Where a record keeps its conversation and its turns.

    Paths name nested fields with dots; ``[]`` stands for the elements of an
    array.  ``turns`` lists ``(role, text path)`` for fixed roles, or
    ``(role path, text path)`` under ``each`` for arrays of messages and for
    records that are one turn each.  ``joined`` names a path whose text is
    added to the first turn after an empty line.  ``optional`` paths may be
    missing.
    """

    conversation: str
    turns: tuple[tuple[str, str], ...] = ()
    each: str | None = None
    role: str | None = None
    text: str | None = None
    order: str | None = None
    joined: str | None = None
    optional: tuple[str, ...] = ()

    def paths(self) -> set[str]:
        inner = [f"{self.each}[].{p}" if self.each else p for p in (self.role, self.text, self.order) if p]
        return {p for p in [self.conversation, self.joined, *[t[1] for t in self.turns], *inner] if p} | set(self.optional)


LAYOUTS = (
    # one record for each turn
    Layout("conv_id", role="role", text="text", order="turn", optional=("text", "role", "turn")),
    Layout("id", role="message.role", text="message.content", order="index", optional=("message.content", "message.role", "index")),
    Layout("dialog", role="from", text="value", order="step", optional=("value", "from", "step")),
    # one record for each conversation
    Layout("id", each="messages", role="role", text="content", optional=("messages[].content",)),
    Layout("id", each="conversations", role="from", text="value", optional=("conversations[].value",)),
    Layout("id", turns=(("user", "prompt"), ("assistant", "response")), optional=("response",)),
    Layout("id", turns=(("user", "prompt"), ("assistant", "completion")), optional=("completion",)),
    Layout("id", turns=(("system", "system"), ("user", "prompt"), ("assistant", "response"))),
    Layout("id", turns=(("user", "instruction"), ("assistant", "output")), joined="input", optional=("input",)),
)
ROLE_NAMES = {"human": "user", "gpt": "assistant", "bot": "assistant", "model": "assistant"}
"""Other names of the canonical roles."""


def field_paths(value: object, prefix: str = "") -> set[str]:
    """The paths of all fields of a record that are not null."""
    if isinstance(value, dict):
        return set().union(*[field_paths(v, f"{prefix}.{k}" if prefix else k) for k, v in value.items()])
    if isinstance(value, list):
        return set().union({f"{prefix}[]"} if not value else set(), *[field_paths(v, f"{prefix}[]") for v in value])
    return set() if value is None else {prefix}


def schema_fingerprint(paths: set[str]) -> str:
    return sha256("\n".join(sorted(paths)).encode()).hexdigest()[:16]


def layout_table(layouts: tuple[Layout, ...] = LAYOUTS) -> dict[str, Layout]:
    """Layouts by fingerprint, one entry for each choice of optional fields; earlier layouts win."""
    table: dict[str, Layout] = {}
    for layout in layouts:
        optional = layout.optional
        for missing in chain.from_iterable(combinations(optional, n) for n in range(len(optional) + 1)):
            table.setdefault(schema_fingerprint(layout.paths() - set(missing)), layout)
    return table


def _at(record: object, path: str | None) -> object:
    for name in (path or "").split("."):
        record = record.get(name) if isinstance(record, dict) else None
    return record


def _text(value: object) -> str | None:
    return value if value is None or isinstance(value, str) else json.dumps(value, ensure_ascii=False)


def record_turns(record: dict, layout: Layout) -> list[tuple[int | None, str | None, str | None]]:
    """``(order, role, text)`` of each turn that a record holds."""
    if layout.turns:
        turns = [(k, role, _text(_at(record, path))) for k, (role, path) in enumerate(layout.turns)]
        more = _text(_at(record, layout.joined)) if layout.joined else None
        if more:
            turns[0] = (0, turns[0][1], f"{turns[0][2] or ''}\n\n{more}")
        return turns
    items = _at(record, layout.each) or [] if layout.each else [record]
    turns = []
    for k, item in enumerate(items):
        order, role = _at(item, layout.order) if layout.order else k, _text(_at(item, layout.role))
        turns.append((order if isinstance(order, int) else None, ROLE_NAMES.get(role, role), _text(_at(item, layout.text))))
    return turns


def _to_turns(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    table = layout_table()
    schema = pa.schema([("conv_id", pa.int64()), ("turn", pa.int64()), ("role", pa.string()), ("text", pa.string()),
                        ("fingerprint", pa.string()), ("problem", pa.string())])
    for batch in batches:
        rows = []
        for line in batch.column("record").to_pylist():
            try:
                record = json.loads(line or "")
            except ValueError:
                rows.append((None, None, None, None, None, "not JSON"))
                continue
            fingerprint = schema_fingerprint(field_paths(record))
            layout = table.get(fingerprint)
            if layout is None:
                rows.append((None, None, None, None, fingerprint, "unknown layout"))
                continue
            conversation = _at(record, layout.conversation)
            if not isinstance(conversation, int):
                rows.append((None, None, None, None, fingerprint, "the conversation's id is not a whole number"))
                continue
            rows += [(conversation, *turn, fingerprint, None) for turn in record_turns(record, layout)]
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema, strict=True)] if rows else
                                         [pa.array([], f.type) for f in schema], schema=schema)


def canonical_turns(records: DataFrame) -> DataFrame:
    """``(conv_id, turn, role, text, fingerprint, problem)`` for the turns in ``records (record)``, JSON texts.

    A record that is no JSON, has an unknown layout or no whole number as its
    conversation's id gives one row with its ``problem`` and no turn.  Other
    columns are ignored.
    """
    return records.select(F.col("record").cast("string").alias("record")).mapInArrow(
        _to_turns, "conv_id long, turn long, role string, text string, fingerprint string, problem string")


# Markers around a turn, by role; other roles are named in their opening marker.
MARKERS = {"system": ("<<SYS>>", "<</SYS>>"), "user": ("[INST]", "[/INST]"), "assistant": ("<s>", "</s>")}
NAMED = ("<|", "|>", "<|end|>")
_CONTROL = re.compile("|".join(re.escape(m) for m in sorted({*chain(*MARKERS.values()), *NAMED}, key=len, reverse=True)))


def escape(text: str) -> str:
    """Double backslashes, and break every marker with one after its first character."""
    return _CONTROL.sub(lambda m: m[0][0] + "\\" + m[0][1:], text.replace("\\", "\\\\"))


def unescape(text: str) -> str:
    return re.sub(r"\\(.)", r"\1", text, flags=re.DOTALL)


def format_turn(role: str | None, text: str | None) -> tuple[str, int, int]:
    """A turn with its markers, and where the text to learn from starts and ends in it (0, 0 if none)."""
    body = escape(text or "")
    opening, closing = MARKERS.get(role or "", (f"{NAMED[0]}{escape(role or '')}{NAMED[1]}", NAMED[2]))
    learn = role == "assistant"
    return f"{opening}{body}{closing}", len(opening) * learn, (len(opening) + len(body)) * learn


def parse_turns(formatted: str) -> list[tuple[str, str]]:
    """``(role, text)`` of each turn in formatted text."""
    turns, at = [], 0
    while at < len(formatted):
        role = next((r for r, (opening, _) in MARKERS.items() if formatted.startswith(opening, at)), None)
        if role is not None:
            start, closing = at + len(MARKERS[role][0]), MARKERS[role][1]
        else:
            named = formatted.index(NAMED[1], at)
            role, start, closing = unescape(formatted[at + len(NAMED[0]): named]), named + len(NAMED[1]), NAMED[2]
        end = formatted.index(closing, start)
        turns.append((role, unescape(formatted[start:end])))
        at = end + len(closing)
    return turns


def _format(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        done = [format_turn(r, t) for r, t in zip(batch.column("role").to_pylist(), batch.column("text").to_pylist(), strict=True)]
        yield pa.RecordBatch.from_pydict({
            "conv_id": batch.column("conv_id"), "position": batch.column("position"), "formatted": pa.array([d[0] for d in done], pa.string()),
            "loss_start": pa.array([d[1] for d in done], pa.int64()), "loss_end": pa.array([d[2] for d in done], pa.int64())})


def format_conversations(turns: DataFrame) -> DataFrame:
    """``(conv_id, position, formatted, loss_start, loss_end)`` for every turn of ``turns (conv_id, turn, role, text)``.

    A conversation's text is its ``formatted`` pieces by ``position``, with
    nothing between them; a piece per turn keeps conversations of any length
    out of a single row.  Characters from ``loss_start`` up to ``loss_end``
    of a piece are to be learned from.  A null text or role is an empty one;
    turns with equal or null numbers are ordered by role, then text, and
    repeated turns are kept.
    """
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    numbered = turns.select("conv_id", F.row_number().over(order).alias("position"), "role", "text")
    return numbered.mapInArrow(_format, "conv_id long, position int, formatted string, loss_start long, loss_end long")


def _summaries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ("conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars")
    now, turns, chars, loss, size, all_text, learned = object(), 0, 0, 0, 0, None, None

    def row() -> tuple:
        return now, turns, all_text.hexdigest(), loss, learned.hexdigest(), chars

    for batch in batches:
        rows = []
        for conv_id, formatted, start, end in zip(*[batch.column(c).to_pylist() for c in
                                                    ("conv_id", "formatted", "loss_start", "loss_end")], strict=True):
            if all_text is None or conv_id != now:
                if all_text is not None:
                    rows.append(row())
                now, turns, chars, loss, all_text, learned = conv_id, 0, 0, 0, sha256(), sha256()
            for role, text in parse_turns(formatted):
                turns += 1
                all_text.update(f"{role}\n{text}\n".encode("utf-8", "replace"))
            under_mask = unescape(formatted[start:end])
            loss += len(under_mask)
            learned.update(under_mask.encode("utf-8", "replace"))
            chars += len(formatted)
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], names)
    if all_text is not None:
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.string() if isinstance(c[0], str) else pa.int64()) for c in zip(row())], names)


def read_back(formatted: DataFrame) -> DataFrame:
    """Digests of the turns and of the text to learn from, one row for each conversation, read from its formatted text."""
    ordered = formatted.repartition("conv_id").sortWithinPartitions("conv_id", "position")
    return ordered.mapInArrow(_summaries, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, "
                                          "loss_sha256 string, formatted_chars long")
