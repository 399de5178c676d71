"""Chat transcripts in one text format from conversations in many layouts.

Sources store chats as one row per turn, as lists of messages, or as prompt and answer or
instruction fields. The nested field paths of a record are hashed to a fingerprint, and
the fingerprint selects the declarative mapping that yields its turns (role, text).

A turn is written as ``<|im_start|>role``, a line end, the text and ``<|im_end|>``. A text that
itself holds ``<|`` gets a backslash in between, one more than it had, so that no text can
end its turn or open another, and the original can be restored. Turns stay rows, each with
the span of its text that counts for the loss, because a conversation may be too long for
one value; the transcript is their concatenation.
"""

from __future__ import annotations

import hashlib
import json
import re
from collections.abc import Iterator
from functools import cache
from itertools import combinations
from typing import NamedTuple

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

START, END = "<|im_start|>", "<|im_end|>\n"
LEARNED_ROLE = "assistant"


class Layout(NamedTuple):
    """Where the turns of a record are.

    ``turns`` lists (role, path of the text); a role that starts with ``$`` is itself a path.
    Paths with ``[]`` read one turn from each list element; a second ``[]`` joins the parts of
    its text. ``optional`` paths may be absent.
    """

    name: str
    turns: tuple[tuple[str, str], ...]
    optional: tuple[str, ...] = ()


LAYOUTS = (
    Layout("turn rows", (("$role", "text"),)),
    Layout("messages", (("$messages[].role", "messages[].content"),)),
    Layout("messages in parts", (("$messages[].role", "messages[].content[].text"),), ("messages[].content", "messages[].content[]")),
    Layout("conversations", (("$conversations[].from", "conversations[].value"),)),
    Layout("instruction", (("system", "system"), ("user", "instruction"), ("user", "input"), ("assistant", "output")),
           ("system", "input")),
    Layout("prompt and response", (("system", "system"), ("user", "prompt"), ("assistant", "response")), ("system",)),
    Layout("question and answer", (("user", "question"), ("assistant", "answer"))),
)
ROLES = {"human": "user", "gpt": "assistant", "bot": "assistant", "model": "assistant"}


def fingerprint(paths: set[str]) -> str:
    """Hash of the field paths that any layout uses; other fields don't matter."""
    return hashlib.sha256("\n".join(sorted(paths & _known_paths())).encode()).hexdigest()[:16]


def _paths(layout: Layout) -> set[str]:
    return {p for role, text in layout.turns for p in (text, role[1:] if role[0] == "$" else text)} | set(layout.optional)


@cache
def _known_paths() -> set[str]:
    return {p for layout in LAYOUTS for p in _paths(layout)}


@cache
def layouts_by_fingerprint() -> dict[str, Layout]:
    """Every layout under the fingerprint of each set of fields it accepts."""
    found = {}
    for layout in LAYOUTS:
        for n in range(len(layout.optional) + 1):
            for absent in combinations(layout.optional, n):
                found[fingerprint(_paths(layout) - set(absent))] = layout
    return found


def schema_paths(kind: T.DataType, prefix: str = "") -> set[str]:
    """Field paths of a column type; ``[]`` stands for the elements of a list."""
    if isinstance(kind, T.StructType):
        return {p for f in kind for p in schema_paths(f.dataType, f"{prefix}.{f.name}" if prefix else f.name)}
    if isinstance(kind, T.ArrayType):
        return schema_paths(kind.elementType, f"{prefix}[]")
    return {prefix}


def value_paths(value: object, prefix: str = "") -> set[str]:
    """Field paths of a parsed JSON value, in the notation of ``schema_paths``."""
    if isinstance(value, dict):
        return {p for k, v in value.items() for p in value_paths(v, f"{prefix}.{k}" if prefix else k)}
    if isinstance(value, list):
        return {p for v in value for p in value_paths(v, f"{prefix}[]")}
    return {prefix}


def said_text(value: object) -> str:
    """The text of a JSON value: null is empty, and a list's parts are joined.

    Parts without a text, such as images, say nothing. Other values keep their JSON notation.
    """
    if value is None or isinstance(value, str):
        return value or ""
    if isinstance(value, list):
        return "".join(said_text(part.get("text") if isinstance(part, dict) else part) for part in value)
    return json.dumps(value, ensure_ascii=False)


def record_turns(body: str | None) -> list[tuple[str, str]] | None:
    """The turns of one JSON record, or None if it is invalid, nested too deep, or no layout fits."""
    try:
        record = json.loads(body or "")
        layout = layouts_by_fingerprint().get(fingerprint(value_paths(record)))
        if layout is None or not isinstance(record, dict):
            return None
        turns = []
        for role, text in layout.turns:
            if "[]." in text:
                field, part = text.split("[].", 1)
                part, named = part.split("[]")[0], role.split("[].")[1]
                if not all(isinstance(m, dict) for m in record[field]):
                    return None
                turns += [(said_text(m.get(named)), said_text(m.get(part))) for m in record[field]]
            elif text in record:
                turns.append((said_text(record[role[1:]]) if role[0] == "$" else role, said_text(record[text])))
    except (ValueError, RecursionError):
        return None
    return [(ROLES.get(r, r), t) for r, t in turns]


def turns_from_json(records: DataFrame) -> DataFrame:
    """Turns (conv_id, turn, role, text) of JSON records (conv_id, body) in mixed layouts.

    A record whose layout is unknown gives one row with null turn, role and text, so that
    none is lost unseen.
    """

    def parse(bodies: pd.Series) -> pd.Series:
        return pd.Series([
            None if (found := record_turns(b)) is None else [{"role": r, "text": t} for r, t in found] for b in bodies
        ], dtype=object)

    turns = F.pandas_udf(parse, "array<struct<role: string, text: string>>")("body")
    return records.select("conv_id", F.posexplode_outer(turns).alias("turn", "said")).select(
        "conv_id", F.col("turn").cast("long").alias("turn"), "said.role", "said.text"
    )


def turns_from_rows(rows: DataFrame) -> DataFrame:
    """Turns of a table with one row per turn; its schema's fingerprint picks the mapping."""
    layout = layouts_by_fingerprint().get(fingerprint(schema_paths(rows.schema)))
    if layout is None or layout.turns[0][0][0] != "$" or "[]" in layout.turns[0][1]:
        raise ValueError(f"no row layout has the fields {sorted(schema_paths(rows.schema))}")
    role, text = layout.turns[0]
    return rows.select("conv_id", "turn", F.col(role[1:]).alias("role"), F.col(text).alias("text"))


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def format_turns(turns: DataFrame) -> DataFrame:
    """(conv_id, turn, formatted, loss_start, loss_end) for each turn; null texts are empty.

    ``loss_start`` and ``loss_end`` bound the characters of ``formatted`` that a model learns
    from: the texts of the assistant. Line ends in a role are escaped as ``\\n``.
    """
    role = F.coalesce("role", F.lit(""))
    head = F.concat(F.lit(START), escape(F.replace(F.replace(role, F.lit("\\"), F.lit("\\\\")), F.lit("\n"), F.lit("\\n"))), F.lit("\n"))
    body = escape(F.coalesce("text", F.lit("")))
    learned = role == LEARNED_ROLE
    return turns.select(
        "conv_id", "turn",
        F.concat(head, body, F.lit(END)).alias("formatted"),
        F.when(learned, F.char_length(head)).otherwise(0).alias("loss_start"),
        F.when(learned, F.char_length(head) + F.char_length(body)).otherwise(0).alias("loss_end"),
    )


def read_back(formatted: DataFrame) -> DataFrame:
    """Sizes and digests of each conversation, read from its formatted turns.

    Turns are sorted into order and read as a stream, so a conversation of any length is
    never held in memory. Equal turn numbers are ordered by their content.
    """
    mark = re.compile(r"<\\(\\*)\|")
    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, state = None, None

        def result() -> tuple:
            return (current[0], state[0], state[1].hexdigest(), state[2], state[3].hexdigest(), state[4])

        for batch in batches:
            out = []
            for conv, piece, start, end in zip(
                batch["conv_id"].astype(object), batch["formatted"], batch["loss_start"], batch["loss_end"]
            ):
                key = (None if pd.isna(conv) else conv,)
                if key != current:
                    if current is not None:
                        out.append(result())
                    current, state = key, [0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                role, text = piece[len(START): -len(END)].split("\n", 1)
                role = re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], mark.sub(r"<\1|", role))
                learned = mark.sub(r"<\1|", piece[start:end])
                state[0] += 1
                state[1].update(f"{role}\n{mark.sub(r'<\1|', text)}\n".encode("utf-8", "replace"))
                state[2] += len(learned)
                state[3].update(learned.encode("utf-8", "replace"))
                state[4] += len(piece)
            yield pd.DataFrame(out, columns=names)
        if current is not None:
            yield pd.DataFrame([result()], columns=names)

    ordered = formatted.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "formatted")
    return ordered.mapInPandas(
        read, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    )


def formatted_conversations(turns: DataFrame) -> DataFrame:
    """Formats a table of turns and describes every conversation of the result."""
    return read_back(format_turns(turns_from_rows(turns)))
