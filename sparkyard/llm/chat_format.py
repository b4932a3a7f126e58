"""Chat formatting by schema fingerprints.

Chat records come in many layouts. The paths of a record's nested fields,
hashed, select a declarative mapping that turns it into canonical turns. The
turns are written with marks that texts can't contain: characters that could
form a mark are escaped, and reading turns them back."""

from __future__ import annotations

import hashlib
import json
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from sparkyard.session import ship_package

OPEN, CLOSE = "### ", "</turn>\n"
# Escapes of the characters that marks are made of; the backslash goes first.
ESCAPES = (("\\", "\\b"), ("<", "\\l"), ("#", "\\h"))
ROLE_ESCAPES = (*ESCAPES, (":", "\\c"))
TRAINED = "assistant"


def text_of(value) -> str:
    """A field's text; null and a missing field are empty."""
    if not isinstance(value, str | None):
        raise ValueError(f"a text is expected, not {value!r}")
    return value or ""


@dataclass(frozen=True)
class Layout:
    """Where the turns of a record are. ``turns`` names a list whose items have
    fields ``role`` and ``text``; otherwise ``fields`` gives (role, fields that
    form its text) in order. ``roles`` renames roles."""

    name: str
    turns: str = ""
    role: str = ""
    text: str = ""
    fields: tuple[tuple[str, tuple[str, ...]], ...] = ()
    roles: tuple[tuple[str, str], ...] = ()

    def paths(self) -> set[str]:
        if self.turns:
            return {f"{self.turns}[].{self.role}", f"{self.turns}[].{self.text}"}
        return {f for _, names in self.fields for f in names}

    def read(self, record: dict) -> list[tuple[str, str]]:
        if self.turns:
            names = dict(self.roles)
            roles = [text_of(t.get(self.role)) for t in record[self.turns]]
            return [(names.get(r, r), text_of(t.get(self.text))) for r, t in zip(roles, record[self.turns], strict=True)]
        return [(role, "\n".join(filter(None, (text_of(record[n]) for n in names)))) for role, names in self.fields]


LAYOUTS = (
    Layout("messages", turns="messages", role="role", text="content"),
    Layout("shared", turns="conversations", role="from", text="value",
           roles=(("human", "user"), ("gpt", "assistant"))),
    Layout("instruction", fields=(("user", ("instruction",)), ("assistant", ("output",)))),
    Layout("instruction with input", fields=(("user", ("instruction", "input")), ("assistant", ("output",)))),
    Layout("prompt", fields=(("user", ("prompt",)), ("assistant", ("completion",)))),
    Layout("prompt and response", fields=(("user", ("prompt",)), ("assistant", ("response",)))),
    Layout("question", fields=(("user", ("question",)), ("assistant", ("answer",)))),
)


def field_paths(value, at: str = "") -> set[str]:
    if isinstance(value, dict):
        return {p for k, v in value.items() for p in field_paths(v, f"{at}.{k}" if at else k)}
    if isinstance(value, list):
        return {p for v in value for p in field_paths(v, f"{at}[]")} or {f"{at}[]"}
    return {at}


def fingerprint(paths: set[str]) -> str:
    return hashlib.sha256("\n".join(sorted(paths)).encode()).hexdigest()[:16]


def escaped(text: str, escapes=ESCAPES) -> str:
    for plain, code in escapes:
        text = text.replace(plain, code)
    return text


def unescaped(text: str, escapes=ESCAPES) -> str:
    for plain, code in reversed(escapes):
        text = text.replace(code, plain)
    return text


def written(turns: list[tuple[str, str]]) -> tuple[str, list[int], list[int]]:
    """The formatted chat, and where the spans that the loss covers start and end."""
    parts, starts, ends, at = [], [], [], 0
    for role, text in turns:
        head, body = f"{OPEN}{escaped(role, ROLE_ESCAPES)}: ", escaped(text)
        if role == TRAINED:
            starts.append(at + len(head))
            ends.append(at + len(head) + len(body))
        parts += [head, body, CLOSE]
        at += len(head) + len(body) + len(CLOSE)
    return "".join(parts), starts, ends


def read_turns(chat: str) -> list[tuple[str, str]]:
    """The (role, text) turns of a formatted chat."""
    turns = (part[len(OPEN):].partition(": ") for part in chat.split(CLOSE)[:-1])
    return [(unescaped(role, ROLE_ESCAPES), unescaped(text)) for role, _, text in turns]


def format_chats(records: DataFrame, key: str, record: str = "record",
                 layouts: tuple[Layout, ...] = LAYOUTS) -> DataFrame:
    """Format JSON records of any known layout. Returns the key, the layout's
    name, the chat and its loss spans in code points, end exclusive. A record
    that is null, isn't valid JSON, fits no layout or has other values in place of
    texts stays, with nulls. An
    empty list of turns gives an empty chat."""
    ship_package(records.sparkSession)
    known = {fingerprint(x.paths()): x for x in layouts}
    known |= {fingerprint({f"{x.turns}[]"}): x for x in layouts if x.turns}

    def one(text):
        try:
            value = json.loads(text or "null")
            layout = known.get(fingerprint(field_paths(value)))
            return (layout.name, *written(layout.read(value))) if layout else (None,) * 4
        except ValueError:
            return (None,) * 4

    def run(batches):
        for batch in batches:
            rows = list(map(one, batch.column(1).to_pylist()))
            types = [pa.string(), pa.string(), pa.list_(pa.int32()), pa.list_(pa.int32())]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array([r[i] for r in rows], t) for i, t in enumerate(types))],
                names=[key, "layout", "chat", "loss_starts", "loss_ends"])

    kind = records.schema[key].dataType.simpleString()
    return records.select(key, record).mapInArrow(
        run, f"`{key}` {kind}, layout string, chat string, loss_starts array<int>, loss_ends array<int>")


def message_records(rows: DataFrame) -> DataFrame:
    """One JSON record per conversation from rows (conv_id, turn, role, text).
    Turns that share a number are ordered by role and text."""
    turns = F.array_sort(F.collect_list(F.struct("turn", F.coalesce("role", F.lit("")).alias("role"),
                                                 F.coalesce("text", F.lit("")).alias("content"))))
    messages = F.transform(turns, lambda t: F.struct(t["role"].alias("role"), t["content"].alias("content")))
    return rows.groupBy("conv_id").agg(F.to_json(F.struct(messages.alias("messages"))).alias("record"))


def chat_digests(chats: DataFrame) -> DataFrame:
    """What formatted chats hold, read back from their text and loss spans."""
    ship_package(chats.sparkSession)

    def run(batches):
        for batch in batches:
            rows = []
            for r in batch.to_pylist():
                turns = read_turns(r["chat"])
                loss = "".join(unescaped(r["chat"][a:b]) for a, b in zip(r["loss_starts"], r["loss_ends"], strict=True))
                whole = "".join(f"{role}\n{text}\n" for role, text in turns)
                rows.append((r["conv_id"], len(turns), hashlib.sha256(whole.encode()).hexdigest(), len(loss),
                             hashlib.sha256(loss.encode()).hexdigest(), len(r["chat"])))
            yield pa.RecordBatch.from_pylist([dict(zip(names, r, strict=True)) for r in rows], schema=schema)

    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
    schema = pa.schema([(n, pa.string() if n.endswith("256") else pa.int64()) for n in names])
    return chats.select("conv_id", "chat", "loss_starts", "loss_ends").mapInArrow(
        run, "conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, formatted_chars bigint")
