"""Chat training text from conversations in many layouts.

Datasets store dialogues as message lists, prompts with responses, or
instructions with outputs. A hash of the nested field paths that a row has
selects the declared mapping that turns it into canonical turns. Turns are
written with marks that their own text cannot forge, next to a loss mask.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

TURNS = "array<struct<role: string, text: string>>"
# A mapping is a message list with its role and text fields, or the fields whose
# texts make up each turn. Its field paths identify the layout.
MESSAGE_LISTS = (("messages", "role", "content"), ("messages", "from", "value"), ("conversations", "from", "value"),
                 ("conversations", "role", "content"))
FIELD_TURNS = tuple((*system, ("user", asked), ("assistant", (answer,)))
                    for system in ((), (("system", ("system",)),))
                    for asked, answer in ((("prompt",), "response"), (("prompt",), "completion"), (("question",), "answer"),
                                          (("instruction",), "output"), (("instruction", "input"), "output")))
SPEAKERS = {"human": "user", "gpt": "assistant", "bot": "assistant"}

END = "\n</turn>\n"
CONTROL = ("\\", "###", "</turn>")


def layout_paths(mapping: tuple) -> list[str]:
    if mapping in MESSAGE_LISTS:
        return [f"{mapping[0]}[].{field}" for field in mapping[1:]]
    return [field for _, fields in mapping for field in fields]


def fingerprint(paths: list[str]) -> str:
    return hashlib.sha256("\n".join(sorted(paths)).encode()).hexdigest()


# Some datasets repeat the first message in a field of its own; the list alone gives the turns.
REPEATED_FIELDS = ("prompt", "question", "instruction")
LAYOUTS = {fingerprint(layout_paths(m)): m for m in (*MESSAGE_LISTS, *FIELD_TURNS)} | {
    fingerprint([*layout_paths(m), field]): m for m in MESSAGE_LISTS for field in REPEATED_FIELDS}
KNOWN_PATHS = sorted({path for m in LAYOUTS.values() for path in layout_paths(m)})


def schema_paths(kind: T.DataType, at: str = "") -> list[str]:
    """All nested field paths of a type; ``[]`` stands for the elements of an array."""
    if isinstance(kind, T.StructType):
        return [p for f in kind for p in schema_paths(f.dataType, f"{at}.{f.name}" if at else f.name)]
    return schema_paths(kind.elementType, f"{at}[]") if isinstance(kind, T.ArrayType) else [at]


def mapped(mapping: tuple, messages, text) -> Column:
    """Turns by one mapping; ``messages`` gets a list with its role and text fields, ``text`` a field."""
    if mapping in MESSAGE_LISTS:
        _, role, content = mapping
        rename = F.create_map(*[F.lit(x) for pair in SPEAKERS.items() for x in pair])
        speaker = (lambda m: F.coalesce(rename[m[role]], m[role])) if role == "from" else (lambda m: m[role])
        return F.transform(messages(*mapping), lambda m: F.struct(
            F.coalesce(speaker(m), F.lit("")).alias("role"), F.coalesce(m[content], F.lit("")).alias("text")))
    return F.array(*[F.struct(F.lit(role).alias("role"), F.concat_ws("\n\n", *map(text, fields)).alias("text"))
                     for role, fields in mapping])


def column_turns(rows: DataFrame) -> Column:
    """The canonical turns of a table whose columns follow one of the layouts; other columns do not matter."""
    found = [p for p in schema_paths(rows.schema) if p in KNOWN_PATHS]
    if (mapping := LAYOUTS.get(fingerprint(found))) is None:
        raise ValueError(f"no chat layout has exactly the fields {found}")
    return mapped(mapping, lambda name, *_: F.col(name), F.col)


def json_turns(json: Column) -> Column:
    """The canonical turns of JSON rows, each in a layout of its own; null where no layout fits.

    Fields that are null count as missing, and fields that no layout has do not matter.
    A list has the fields of all its messages.
    """
    value = F.try_parse_json(json)

    def has(path):
        name, _, field = path.partition("[].")
        if not field:
            return F.try_variant_get(value, f"$.{path}", "string").isNotNull()
        return F.exists(F.try_variant_get(value, f"$.{name}", "array<variant>"),
                        lambda m: F.try_variant_get(m, f"$.{field}", "string").isNotNull())

    present = [F.when(has(path), path) for path in KNOWN_PATHS]
    layout = F.sha2(F.concat_ws("\n", *present), 256)

    def messages(name, role, content):
        return F.try_variant_get(value, f"$.{name}", f"array<struct<`{role}`: string, `{content}`: string>>")

    turns = F.lit(None).cast(TURNS)
    for key, mapping in LAYOUTS.items():
        turns = F.when(layout == key, mapped(
            mapping, messages, lambda field: F.try_variant_get(value, f"$.{field}", "string"))).otherwise(turns)
    return turns


def gather_messages(rows: DataFrame, conversation: str, turn: str, role: str, text: str) -> DataFrame:
    """One row with a ``messages`` list for each conversation of a table with one row for each turn.

    Turns come in order, equal ones by role and text, nulls first. A conversation is
    one training example, so all its turns meet in one row.
    """
    turns = F.sort_array(F.collect_list(F.struct(
        F.col(turn).alias("turn"), F.col(role).alias("role"), F.coalesce(F.col(text), F.lit("")).alias("content"))))
    return rows.groupBy(F.col(conversation).alias("conv_id")).agg(turns.alias("messages"))


def escaped(text: Column) -> Column:
    """Put a backslash before every backslash and control string."""
    for mark in CONTROL:
        text = F.replace(text, F.lit(mark), F.lit("\\" + mark))
    return text


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def chat_segments(turns: Column) -> Column:
    """The training text as a list of ``text`` and ``loss``; only what assistants say counts for the loss.

    Joined, the segments read ``### role``, the escaped text and ``</turn>`` for each turn, on lines
    of their own.
    """
    def segment(text, loss):
        return F.struct(text.alias("text"), loss.alias("loss"))

    return F.flatten(F.transform(turns, lambda t: F.array(
        segment(F.concat(F.lit("### "), F.url_encode(t["role"]), F.lit("\n")), F.lit(False)),
        segment(escaped(t["text"]), t["role"] == "assistant"), segment(F.lit(END), F.lit(False)))))


def chat_text(segments: Column) -> Column:
    return F.array_join(F.transform(segments, lambda s: s["text"]), "")


def loss_text(segments: Column) -> Column:
    """What the assistants said, as they said it."""
    return unescaped(F.array_join(F.transform(F.filter(segments, lambda s: s["loss"]), lambda s: s["text"]), ""))


def read_turns(text: Column) -> Column:
    """The turns that a training text was written from."""
    turns = F.filter(F.split(text, END, -1), lambda part: F.length(part) > 0)
    return F.transform(turns, lambda part: F.struct(
        F.url_decode(F.substring_index(F.substring(part, F.lit(5), F.length(part)), "\n", 1)).alias("role"),
        unescaped(F.substring(part, F.instr(part, "\n") + 1, F.length(part))).alias("text")))


def format_conversations(conversations: DataFrame) -> DataFrame:
    """``conv_id``, the training text ``formatted`` and its ``segments``, from a table in a known layout.

    Null roles and texts count as empty. An empty table gives no rows.
    """
    segments = conversations.select("conv_id", chat_segments(column_turns(conversations)).alias("segments"))
    return segments.select("conv_id", chat_text(F.col("segments")).alias("formatted"), "segments")


def conversation_digests(rows: DataFrame) -> DataFrame:
    """Format conversations given by turn, read them back, and return digests of turns and loss text."""
    made = format_conversations(gather_messages(rows, "conv_id", "turn", "role", "text"))
    read = made.select("conv_id", read_turns(F.col("formatted")).alias("turns"), F.length("formatted").alias("n_chars"),
                       loss_text(F.col("segments")).alias("loss"))
    spoken = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(spoken, 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"),
        F.col("n_chars").cast("long").alias("formatted_chars"))
