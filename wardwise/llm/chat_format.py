"""Bring chat records of many layouts into one text format with a loss mask."""

from __future__ import annotations

import hashlib
import json
import re
from collections.abc import Iterator
from itertools import chain, combinations
from typing import Any, NamedTuple

from pyspark.sql import DataFrame

from wardwise.llm.arrow_map import map_rows


class Layout(NamedTuple):
    """Where a kind of record keeps its turns.

    Either ``turns`` names the role and field of each turn in order (several
    fields may share one), or ``listing``, ``role`` and ``text`` name a list and
    the fields of its items.  Records may lack the ``optional`` fields.
    ``roles`` renames roles.
    """

    name: str
    turns: tuple[tuple[str, tuple[str, ...]], ...] = ()
    optional: tuple[str, ...] = ()
    listing: str = ""
    role: str = ""
    text: str = ""
    roles: dict[str, str] = {}


LAYOUTS = (
    Layout("messages", listing="messages", role="role", text="content"),
    Layout("from and value", listing="conversations", role="from", text="value", roles={"human": "user", "gpt": "assistant"}),
    Layout("prompt and response", turns=(("system", ("system",)), ("user", ("prompt",)), ("assistant", ("response",))), optional=("system",)),
    Layout("instruction", turns=(("system", ("system",)), ("user", ("instruction", "input")), ("assistant", ("output",))), optional=("system", "input")),
)

TURN, END = "<|turn|>", "<|end|>"
#: Strings that this or another template may read as control.
CONTROL = (TURN, END, "<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>", "<|im_start|>", "<|im_end|>", "<|endoftext|>")
#: A control string with any number of backslashes behind its first character.
_GUARDED = re.compile("|".join(rf"{re.escape(c[0])}(?:\\)*{re.escape(c[1:])}" for c in CONTROL))
_TURN = re.compile(rf"{re.escape(TURN)}([^\n]*)\n(.*?){re.escape(END)}\n", re.DOTALL)


def field_paths(value: Any, path: str = "") -> set[str]:
    """Paths of all fields in a record; the items of a list share one."""
    if isinstance(value, dict):
        return set().union(*(field_paths(v, f"{path}.{k}") | {f"{path}.{k}"} for k, v in value.items()))
    if isinstance(value, list):
        return set().union(*(field_paths(v, f"{path}[]") for v in value))
    return set()


def fingerprint(paths: set[str]) -> str:
    return hashlib.sha256("\n".join(sorted(paths)).encode()).hexdigest()


def _known() -> dict[str, Layout]:
    known = {}
    for layout in LAYOUTS:
        if layout.listing:
            top = f".{layout.listing}"
            known |= {fingerprint({top}): layout, fingerprint({top, f"{top}[].{layout.role}", f"{top}[].{layout.text}"}): layout}
        fields = [f for _, names in layout.turns for f in names]
        for missing in chain.from_iterable(combinations(layout.optional, k) for k in range(len(layout.optional) + 1)):
            if fields:
                known[fingerprint({f".{f}" for f in fields if f not in missing})] = layout
    return known


KNOWN = _known()


def turns_of(record: Any) -> tuple[str, list[tuple[str, str]]] | None:
    """The layout's name and the record's turns as (role, text), or None for an unknown layout."""
    layout = KNOWN.get(fingerprint(field_paths(record)))
    if layout is None:
        return None
    if layout.listing:
        items = record[layout.listing] or []
        return layout.name, [(layout.roles.get(i[layout.role], i[layout.role] or ""), i[layout.text] or "") for i in items]
    return layout.name, [
        (role, "\n".join(record[f] for f in names if record.get(f))) for role, names in layout.turns if any(f in record for f in names)
    ]


def guard(text: str) -> str:
    """Put one more backslash into every control string, so that none is left; ``unguard`` takes it out."""
    return _GUARDED.sub(lambda m: m[0][0] + "\\" + m[0][1:], text)


def unguard(text: str) -> str:
    return _GUARDED.sub(lambda m: m[0][0] + m[0][1 + (m[0][1] == "\\") :], text)


def write_turns(turns: list[tuple[str, str]]) -> tuple[str, list[tuple[int, int]]]:
    """The formatted text and, in code points, the parts of it that the loss counts: what assistants say."""
    parts, spans, at = [], [], 0
    for role, text in turns:
        head = f"{TURN}{json.dumps(guard(role), ensure_ascii=False)[1:-1]}\n"
        body = guard(text)
        if role == "assistant":
            spans.append((at + len(head), at + len(head) + len(body)))
        parts += [head, body, END, "\n"]
        at += len(head) + len(body) + len(END) + 1
    return "".join(parts), spans


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """The turns of a formatted text, as they were."""
    return [(unguard(json.loads(f'"{role}"')), unguard(text)) for role, text in _TURN.findall(formatted)]


def format_chats(records: DataFrame, id_col: str = "id", record_col: str = "record") -> DataFrame:
    """One row for each JSON record: its id, layout, formatted text and loss spans (start, end).

    The set of a record's nested field paths selects the layout.  Null texts
    are empty.  Records that are null, broken or of an unknown layout keep
    their row with nulls, so that none is lost unseen.
    """
    id_type = records.schema[id_col].dataType.simpleString()

    def run(key, record) -> Iterator[tuple]:
        try:
            found = turns_of(json.loads(record or "null"))
        except (ValueError, TypeError):
            found = None
        if found is None:
            yield key, None, None, None
        else:
            text, spans = write_turns(found[1])
            yield key, found[0], text, [{"start": a, "end": b} for a, b in spans]

    return map_rows(records.select(id_col, record_col), run, f"`{id_col}` {id_type}, layout string, formatted string, loss array<struct<start: int, end: int>>")


def read_back(chats: DataFrame, id_col: str = "id") -> DataFrame:
    """What the formatted texts hold, to compare with their sources: counts, and digests of the turns and of the text under the loss mask."""
    id_type = chats.schema[id_col].dataType.simpleString()

    def run(key, text, loss) -> Iterator[tuple]:
        turns = read_turns(text or "")
        learned = "".join(unguard(text[s["start"] : s["end"]]) for s in loss or [])
        whole = "".join(f"{role}\n{said}\n" for role, said in turns)
        yield key, len(turns), digest(whole), len(learned), digest(learned), len(text or "")

    def digest(text: str) -> str:
        return hashlib.sha256(text.encode()).hexdigest()

    schema = f"`{id_col}` {id_type}, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    return map_rows(chats.select(id_col, "formatted", "loss"), run, schema)
