"""Chat records of different layouts as one kind of turns, and these as training text.

Records come as VARIANT values, so one column can hold prompts with completions,
instructions with outputs and lists of messages.  A record's nested field paths
are hashed; the hash selects the declared layout that says where its turns lie.
Fields that no layout names are ignored.  All steps are Spark expressions.

The training text marks each turn as ``<|im_start|>role``, the text and
``<|im_end|>``.  Inside texts ``<|`` becomes ``<\\|`` (and ``<\\|`` gets one more
backslash), so no text can open or close a turn, and ``read_turns`` restores it.
A conversation is one training example and must fit in one row.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field
from hashlib import sha256
from itertools import chain, combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>\n"
TURNS = "array<struct<role:string,text:string>>"
PATH_TOKEN = r"(?:`(?:[^`]|``)*`|[^<>,: ]+): |OBJECT<|ARRAY<|>"


def hashed(paths: Sequence[str]) -> str:
    return sha256("\n".join(sorted(paths)).encode()).hexdigest()


@dataclass(frozen=True)
class Fields:
    """One turn for each of some fields.  ``turns`` pairs roles with fields; a field named twice over two roles is allowed.

    Fields of the same role in a row are one text, a blank line between them.
    Optional fields may be missing; where they are null, they give no text.
    """

    name: str
    turns: tuple[tuple[str, tuple[str, ...]], ...]
    optional: frozenset[str] = frozenset()

    @property
    def paths(self) -> list[str]:
        return [f"$.{f}" for _, fields in self.turns for f in fields]

    def prints(self) -> list[str]:
        needed = [p for p in self.paths if p[2:] not in self.optional]
        some = chain.from_iterable(combinations(sorted(self.optional), n) for n in range(len(self.optional) + 1))
        return [hashed(needed + [f"$.{f}" for f in given]) for given in some]

    def read(self, record: Column) -> Column:
        turns = []
        for role, fields in self.turns:
            values = {f: F.try_variant_get(record, f"$.{f}", "string") for f in fields}
            given = [v if f in self.optional else F.coalesce(v, F.lit("")) for f, v in values.items()]
            turn = F.struct(F.lit(role).alias("role"), F.concat_ws("\n\n", *given).alias("text"))
            turns.append(F.when(F.coalesce(*given).isNotNull(), turn))
        return F.array_compact(F.array(*turns))


@dataclass(frozen=True)
class Messages:
    """One turn for each object of a list; ``roles`` renames roles."""

    name: str
    items: str
    role: str
    text: str
    roles: dict[str, str] = field(default_factory=dict, hash=False)

    @property
    def paths(self) -> list[str]:
        return [f"$.{self.items}", f"$.{self.items}[].{self.role}", f"$.{self.items}[].{self.text}"]

    def prints(self) -> list[str]:
        return [hashed(self.paths), hashed(self.paths[:1])]  # the second is that of an empty list

    def read(self, record: Column) -> Column:
        kind = f"array<struct<`{self.role}`:string,`{self.text}`:string>>"
        items = F.try_variant_get(record, f"$.{self.items}", kind)

        def turn(item: Column) -> Column:
            role = F.coalesce(item[self.role], F.lit(""))
            for theirs, ours in self.roles.items():
                role = F.when(item[self.role] == theirs, ours).otherwise(role)
            return F.struct(role.alias("role"), F.coalesce(item[self.text], F.lit("")).alias("text"))

        return F.transform(items, turn)


LAYOUTS = (
    Fields("prompt", (("system", ("system",)), ("user", ("prompt",)), ("assistant", ("completion",))), frozenset({"system"})),
    Fields("response", (("system", ("system",)), ("user", ("prompt",)), ("assistant", ("response",))), frozenset({"system"})),
    Fields("instruction", (("system", ("system",)), ("user", ("instruction", "input")), ("assistant", ("output",))), frozenset({"system", "input"})),
    Messages("messages", "messages", "role", "content"),
    Messages("shared", "conversations", "from", "value", {"human": "user", "gpt": "assistant"}),
)


def field_paths(record: Column) -> Column:
    """The nested field paths of a VARIANT, such as ``$.messages[].role``."""
    tokens = F.regexp_extract_all(F.schema_of_variant(record), F.lit(f"({PATH_TOKEN})"), F.lit(1))

    def step(state: Column, token: Column) -> Column:
        opened, at, found = state["opened"], state["at"], state["found"]
        inner = F.when(token == "ARRAY<", F.concat(at, F.lit("[]"))).otherwise(at)
        named = F.concat(F.element_at(opened, -1), F.lit("."), F.trim(F.substring_index(token, ": ", 1), F.lit("`")))
        opens, closes = token.isin("OBJECT<", "ARRAY<"), token == ">"
        return F.struct(
            F.when(opens, F.concat(opened, F.array(inner))).when(closes, F.slice(opened, 1, F.size(opened) - 1)).otherwise(opened).alias("opened"),
            F.when(opens, inner).when(closes, at).otherwise(named).alias("at"),
            F.when(opens | closes, found).otherwise(F.concat(found, F.array(named))).alias("found"),
        )

    nothing = F.array().cast("array<string>")
    start = F.struct(nothing.alias("opened"), F.lit("$").alias("at"), nothing.alias("found"))
    return F.aggregate(tokens, start, step, lambda state: state["found"])


def fingerprint(record: Column, layouts: Sequence[Fields | Messages] = LAYOUTS) -> Column:
    """Hash of those of a record's field paths that some layout names."""
    known = F.array(*map(F.lit, sorted({p for layout in layouts for p in layout.paths})))
    return F.sha2(F.array_join(F.array_sort(F.array_intersect(field_paths(record), known)), "\n"), 256)


def canonical_turns(records: DataFrame, record_column: str = "record", layouts: Sequence[Fields | Messages] = LAYOUTS) -> DataFrame:
    """``records`` with ``layout``, the name of each record's layout, and ``turns``, an array of role and text.

    Both replace columns of the same name.  They are null for null records, for
    layouts not declared, and for lists that hold anything but objects with
    role and text.  A null text or role is an empty one.
    """
    taken = {"layout", "turns"}
    record = F.col(f"`{record_column}`")
    kept = [F.col(f"`{c}`") for c in records.columns if c.lower() not in taken]
    printed = records.select(*kept, record.alias("__record"), fingerprint(record, layouts).alias("__print"))
    name, turns = F.lit(None).cast("string"), F.lit(None).cast(TURNS)
    for layout in layouts:
        full, *rest = layout.prints()
        read, fits = layout.read(F.col("__record")), F.col("__print") == full
        if isinstance(layout, Messages):
            fits = fits | (F.col("__print").isin(rest) & (F.size(read) == 0))
        elif rest:
            fits = fits | F.col("__print").isin(rest)
        name, turns = F.when(fits, layout.name).otherwise(name), F.when(fits, read).otherwise(turns)
    return printed.select(*kept, name.alias("layout"), turns.alias("turns"))


def gather_turns(rows: DataFrame, id_column: str = "conv_id", order_column: str = "turn", role_column: str = "role", text_column: str = "text") -> DataFrame:
    """(id, turns) of a table with one row for each turn.

    Rows that share a place stay, ordered by role and text; rows without one come
    first, and those without an id are one conversation.  Nulls stay null.
    """
    turn = F.struct(*(F.col(f"`{c}`").alias(a) for c, a in zip((order_column, role_column, text_column), ("place", "role", "text"))))
    grouped = rows.groupBy(F.col(f"`{id_column}`").alias(id_column)).agg(F.sort_array(F.collect_list(turn)).alias("__turns"))
    turns = F.transform("__turns", lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text")))
    return grouped.select(F.col(f"`{id_column}`"), turns.alias("turns"))


def escaped(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", "<$1|")


def training_segments(turns: Column) -> Column:
    """The training text of ``turns`` in pieces of (text, loss); the model learns only those with ``loss``, the assistant's texts.

    Roles are written as in a URL, which leaves plain names as they are.
    """

    def pieces(turn: Column) -> Column:
        head = F.concat(F.lit(START), F.url_encode(turn["role"]), F.lit("\n"))
        parts = [(head, F.lit(False)), (escaped(turn["text"]), turn["role"] == "assistant"), (F.lit(END), F.lit(False))]
        return F.array(*(F.struct(text.alias("text"), loss.alias("loss")) for text, loss in parts))

    return F.flatten(F.transform(turns, pieces))


def training_text(segments: Column) -> Column:
    return F.array_join(segments["text"], "")


def loss_text(segments: Column) -> Column:
    """All text that the model learns, as the turns had it."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["loss"]), lambda s: unescaped(s["text"])), "")


def read_turns(text: Column) -> Column:
    """The turns of a training text."""

    def turn(marked: Column) -> Column:
        head = F.substring_index(marked, "\n", 1)
        role = F.url_decode(F.substring(head, F.lit(len(START) + 1), F.length(head)))
        body = F.substring(marked, F.length(head) + 2, F.length(marked))
        return F.struct(role.alias("role"), unescaped(body).alias("text"))

    marked = F.split(text, END.replace("|", r"\|"))
    return F.transform(F.slice(marked, F.lit(1), F.size(marked) - 1), turn)


def format_chats(records: DataFrame, record_column: str = "record", layouts: Sequence[Fields | Messages] = LAYOUTS) -> DataFrame:
    """``canonical_turns`` of ``records`` with ``segments``, their training text in pieces; null where the turns are."""
    found = canonical_turns(records, record_column, layouts)
    return found.select(*(F.col(f"`{c}`") for c in found.columns if c.lower() != "segments"), training_segments(F.col("turns")).alias("segments"))


def describe_chats(chats: DataFrame, id_column: str = "conv_id") -> DataFrame:
    """Digests and lengths of formatted chats, read back from their training text."""
    read = chats.select(id_column, "segments", training_text(F.col("segments")).alias("formatted"))
    read = read.select(id_column, "formatted", read_turns(F.col("formatted")).alias("turns"), loss_text(F.col("segments")).alias("learnt"))
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return read.select(
        id_column,
        F.size("turns").cast("bigint").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("learnt").cast("bigint").alias("loss_chars"),
        F.sha2("learnt", 256).alias("loss_sha256"),
        F.length("formatted").cast("bigint").alias("formatted_chars"),
    )
