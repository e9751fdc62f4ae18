"""Chat records of different layouts as one training text with a loss mask.

The fingerprint of a source, a hash of its nested field paths, selects the mapping that turns
its records into canonical turns (role and text). The template writes a turn as

    <turn ROLE>
    TEXT</turn>

with the role URL-encoded. Inside texts a backslash goes between ``<`` and ``turn`` or
``/turn``, behind any that stand there already, so a text can never open or close a turn and
the original comes back exactly. Only built-in functions are used.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructType

_PAIR = "array(struct('user' AS role, {} AS text), struct('assistant' AS role, {} AS text))"

#: Field paths of each known layout, and its turns as SQL; ``turn`` orders records that share a key.
LAYOUTS = {
    ("role", "text", "turn"): "array(struct(role, text))",
    ("messages[].content", "messages[].role"): "transform(messages, m -> struct(m.role AS role, m.content AS text))",
    ("conversations[].from", "conversations[].value"): """transform(conversations, m -> struct(
        CASE m.from WHEN 'human' THEN 'user' WHEN 'gpt' THEN 'assistant' ELSE m.from END AS role, m.value AS text))""",
    ("instruction", "input", "output"): _PAIR.format("concat_ws('\n\n', instruction, nullif(input, ''))", "output"),
    ("instruction", "output"): _PAIR.format("instruction", "output"),
    ("prompt", "response"): _PAIR.format("prompt", "response"),
    ("completion", "prompt"): _PAIR.format("prompt", "completion"),
}


def field_paths(kind: DataType, path: str = "") -> set[str]:
    """The paths of all leaves, such as ``messages[].role``."""
    if isinstance(kind, StructType):
        return {leaf for f in kind for leaf in field_paths(f.dataType, f"{path}.{f.name}" if path else f.name)}
    if isinstance(kind, ArrayType):
        return field_paths(kind.elementType, f"{path}[]")
    return {path}


def fingerprint(paths: set[str]) -> str:
    """A hash of field paths that doesn't depend on their order."""
    return hashlib.sha256("\n".join(sorted(paths)).encode()).hexdigest()


def turns_of(records: DataFrame) -> str:
    """The SQL that maps ``records`` to turns; the layout with the most fields wins, other fields are ignored."""
    paths = field_paths(records.schema)
    mappings = {fingerprint(set(fields)): sql for fields, sql in LAYOUTS.items()}
    for fields in sorted(LAYOUTS, key=len, reverse=True):
        if (found := mappings.get(fingerprint(paths & set(fields)))) and set(fields) <= paths:
            return found
    raise ValueError(f"no layout fits the fields {sorted(paths)}")


def escape(text: Column) -> Column:
    """``text`` without anything that could open or close a turn."""
    return F.regexp_replace(text, r"<(\\*)(/?turn)", r"<\\$1$2")


def unescape(text: Column) -> Column:
    """The original of an escaped text."""
    return F.regexp_replace(text, r"<\\(\\*)(/?turn)", r"<$1$2")


def format_chats(records: DataFrame, key: str = "conv_id", learn: str = "assistant") -> DataFrame:
    """One text for each ``key``: ``formatted``, and ``loss_spans`` (start, length in code points, from 1).

    The spans cover the escaped texts of ``learn`` turns. Records with a ``turn`` column are ordered by
    it, ties by role and text, nulls first; repeated rows stay. A null role or text is empty, and an
    empty table gives no rows. A conversation is one value, so its turns meet in one task.
    """
    order = "turn" if "turn" in records.columns else "cast(0 AS long)"
    turns = records.selectExpr(f"{key} AS key", f"{order} AS turn", f"posexplode({turns_of(records)}) AS (place, said)")
    role, text = (F.coalesce(f"said.{name}", F.lit("")) for name in ("role", "text"))
    head = F.concat(F.lit("<turn "), F.url_encode(role), F.lit(">\n"))
    parts = turns.select("key", "turn", "place", role.alias("role"), text.alias("text"), head.alias("head"), escape(text).alias("body"))
    piece = F.concat("head", "body", F.lit("</turn>\n"))
    ordered = Window.partitionBy("key").orderBy("turn", "place", "role", "text")
    before = F.sum(F.char_length(piece)).over(ordered) - F.char_length(piece)
    span = F.struct(
        (before + F.char_length("head") + 1).cast("long").alias("start"), F.char_length("body").cast("long").alias("length")
    )
    placed = parts.select(
        "key", F.row_number().over(ordered).alias("n"), piece.alias("piece"), F.when(F.col("role") == learn, span).alias("span")
    )
    gathered = placed.groupBy("key").agg(F.sort_array(F.collect_list(F.struct("n", "piece", "span"))).alias("all"))
    return gathered.select(
        F.col("key").alias(key),
        F.array_join(F.col("all.piece"), "").alias("formatted"),
        F.array_compact(F.col("all.span")).alias("loss_spans"),
    )


def read_turns(formatted: Column) -> Column:
    """The turns (role, text) of a formatted text."""
    parts = F.split(formatted, "</turn>\n")

    def turn(part: Column) -> Column:
        end = F.instr(part, ">\n")
        role = F.url_decode(F.substr(part, F.lit(7), end - 7))
        return F.struct(role.alias("role"), unescape(F.substr(part, end + 2)).alias("text"))

    return F.transform(F.slice(parts, 1, F.size(parts) - 1), turn)


def chat_digests(records: DataFrame) -> DataFrame:
    """Every conversation formatted, then read back from the formatted text alone, as digests."""
    formatted = format_chats(records)
    learned = F.transform("loss_spans", lambda s: unescape(F.substr("formatted", s["start"], s["length"])))
    said = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    back = formatted.select(
        "conv_id", "formatted", read_turns(F.col("formatted")).alias("turns"), F.array_join(learned, "").alias("learned")
    )
    return back.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(said, ""), 256).alias("turns_sha256"),
        F.char_length("learned").cast("long").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"),
        F.char_length("formatted").cast("long").alias("formatted_chars"),
    )
