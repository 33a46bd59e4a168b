"""Chat records of many layouts, formatted with one template.

Datasets store conversations as message lists, prompt and completion, or instruction, input and
output, under various names. A record's fingerprint is the hash of its nested field paths. It selects
a declared mapping, which says where roles and texts lie, and so gives canonical turns. The template
marks turns with control strings; the same strings inside texts are escaped, and can be restored.

Everything is DataFrame expressions over VARIANT values, so records of all layouts share a column.
"""

from __future__ import annotations

import json
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN, TEXT, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>"

# What follows "<" or "[" in control strings of this and other common templates.
_CONTROL = r"(?=\||/?s>|/?INST\]|</?SYS>>)"


@dataclass(frozen=True)
class Layout:
    """Where a record holds its turns: a list with a role and a text field, or single fields that
    each are one turn of a fixed role."""

    turns: str = ""
    role: str = ""
    text: str = ""
    fields: dict[str, str] = field(default_factory=dict)  # field name -> role

    def example(self) -> str:
        if self.turns:
            return json.dumps({self.turns: [{self.role: "", self.text: ""}]})
        return json.dumps({name: "" for name in self.fields})

    def read(self, record: Column) -> Column:
        """array<struct<role, text>> of a record of this layout. Null texts and roles are empty;
        single fields that are null or empty make no turn, except for the assistant's."""
        if self.turns:
            kind = f"array<struct<`{self.role}`: string, `{self.text}`: string>>"
            return F.transform(F.variant_get(record, f"$.{self.turns}", kind),
                               lambda t: _turn(t[self.role], t[self.text]))
        return F.filter(F.array(*[_turn(F.lit(role), F.variant_get(record, f"$.{name}", "string"))
                                  for name, role in self.fields.items()]),
                        lambda t: (t["role"] == "assistant") | (t["text"] != ""))


LAYOUTS = (
    Layout("messages", "role", "content"),
    Layout("messages", "role", "text"),
    Layout("conversations", "from", "value"),
    Layout("turns", "role", "text"),
    Layout(fields={"prompt": "user", "completion": "assistant"}),
    Layout(fields={"prompt": "user", "response": "assistant"}),
    Layout(fields={"system": "system", "prompt": "user", "response": "assistant"}),
    Layout(fields={"question": "user", "answer": "assistant"}),
    Layout(fields={"instruction": "user", "output": "assistant"}),
    Layout(fields={"instruction": "system", "input": "user", "output": "assistant"}),
)
# Names that datasets give to the roles of the template.
ROLES = {"human": "user", "gpt": "assistant", "bot": "assistant", "model": "assistant"}


def _turn(role: Column, text: Column) -> Column:
    return F.struct(F.coalesce(role, F.lit("")).alias("role"), F.coalesce(text, F.lit("")).alias("text"))


def fingerprint(record: Column) -> Column:
    """Hash of a VARIANT record's nested field paths, whatever the values and the fields' order."""
    types = r"\b(?:STRING|VOID|BIGINT|DOUBLE|FLOAT|BOOLEAN|DATE|BINARY|TIMESTAMP(?:_NTZ)?|DECIMAL\([0-9, ]+\))(?=[,>]|$)"
    return F.xxhash64(F.regexp_replace(F.schema_of_variant(record), types, ""))


def canonical_turns(record: Column, layouts: tuple[Layout, ...] = LAYOUTS) -> Column:
    """array<struct<role, text>> of a record; null if no layout has its fingerprint."""
    def choose(mark: Column) -> Column:
        turns = F.lit(None).cast("array<struct<role: string, text: string>>")
        for layout in reversed(layouts):
            own = fingerprint(F.parse_json(F.lit(layout.example())))
            turns = F.when(mark == own, layout.read(record)).otherwise(turns)
        return turns

    return F.transform(F.array(fingerprint(record)), choose)[0]


def escaped(text: Column) -> Column:
    """Text in which no control string occurs: one backslash more after its first character."""
    return F.regexp_replace(text, r"([<\[])(\\*)" + _CONTROL, r"$1$2\\")


def restored(text: Column) -> Column:
    """The text that `escaped` was given."""
    return F.regexp_replace(text, r"([<\[])(\\*)\\" + _CONTROL, "$1$2")


def formatted_records(records: DataFrame, id_col: str, record_col: str = "record",
                      layouts: tuple[Layout, ...] = LAYOUTS, roles: dict[str, str] = ROLES) -> DataFrame:
    """(id, segments array<struct<text, loss>>, formatted string) for every record.

    ``record_col`` is a VARIANT (`parse_json` makes one of JSON text). The segments in a row are
    the formatted text, and ``loss`` marks those to learn from: the assistant's texts. A null
    record, one without turns and one of unknown layout give no segments and an empty text.
    """
    turns = F.coalesce(canonical_turns(F.col(record_col), layouts), F.array().cast("array<struct<role: string, text: string>>"))

    def segment(text: Column, loss: Column) -> Column:
        return F.struct(text.alias("text"), loss.alias("loss"))

    def written_turn(turn: Column) -> Column:
        role = turn["role"]
        for name, meant in roles.items():
            role = F.when(turn["role"] == name, meant).otherwise(role)
        return F.array(segment(F.concat(F.lit(TURN), escaped(role), F.lit(TEXT)), F.lit(False)),
                       segment(escaped(turn["text"]), role == "assistant"), segment(F.lit(END), F.lit(False)))

    parts = records.select(F.col(id_col), F.flatten(F.transform(turns, written_turn)).alias("segments"))
    return parts.withColumn("formatted", F.array_join(F.transform("segments", lambda s: s["text"]), ""))


def turns_of(formatted: Column) -> Column:
    """array<struct<role, text>> read back from a formatted text."""
    written_turns = F.filter(F.split(formatted, r"<\|im_end\|>"), lambda t: t != "")
    return F.transform(written_turns, lambda t: F.struct(
        restored(F.substring_index(F.substring(t, len(TURN) + 1, 1 << 30), TEXT, 1)).alias("role"),
        restored(F.substring(t, F.instr(t, TEXT) + len(TEXT), F.lit(1 << 30))).alias("text")))


def gathered_turns(rows: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
                   text_col: str = "text") -> DataFrame:
    """(id, record): conversations stored one turn per row, as records of the ``turns`` layout.

    Turns are ordered by number, nulls first, then by role and text. A conversation becomes one row,
    as it becomes one training text.
    """
    turn = F.struct(F.col(turn_col).alias("turn"), F.coalesce(role_col, F.lit("")).alias("role"),
                    F.coalesce(text_col, F.lit("")).alias("text"))
    turns = F.transform(F.sort_array(F.collect_list(turn)), lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text")))
    return rows.groupBy(id_col).agg(turns.alias("turns")).select(
        id_col, F.to_variant_object(F.struct("turns")).alias("record"))


def read_back(formatted: DataFrame, id_col: str) -> DataFrame:
    """What a formatted conversation holds: its turns and the text to learn from, with digests.

    (id, n_turns, turns_sha256, loss_chars, loss_sha256, formatted_chars): the first digest is of
    each turn's role and text, each with a line break behind it; the second of the assistant's
    texts alone. Both are read from the formatted output, with escapes undone.
    """
    turns = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    loss = F.array_join(F.transform(F.filter("segments", lambda s: s["loss"]), lambda s: restored(s["text"])), "")
    return (formatted.select(id_col, turns_of(F.col("formatted")).alias("turns"), loss.alias("loss"),
                             F.length("formatted").cast("long").alias("formatted_chars"))
            .select(id_col, F.size("turns").cast("long").alias("n_turns"), F.sha2(turns.cast("binary"), 256).alias("turns_sha256"),
                    F.length("loss").cast("long").alias("loss_chars"),
                    F.sha2(F.col("loss").cast("binary"), 256).alias("loss_sha256"), "formatted_chars"))
