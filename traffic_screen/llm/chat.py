"""Chat records of any layout, brought to one list of turns and written in a chat template.

Collections keep conversations as lists of messages, as prompt and response or
as instruction, input and output.  Read together (``spark.read.json`` over a
mixed dump, or a union by name), they are one table with the fields of all
layouts, most of them null.  A record's schema fingerprint is the hash of the
known field paths that it fills.  The fingerprint selects a ``Layout``, which
says where the turns are.

The template marks turns with control strings::

    <|im_start|>user
    What is new?<|im_end|>

Where a text itself holds ``<|``, a backslash goes between the two characters,
after any backslashes that are there already.  So no text can open or close a
turn, and ``parsed_turns`` gives every text back as it was.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

START, END = "<|im_start|>", "<|im_end|>\n"
TURN = "struct<role: string, text: string>"


@dataclass(frozen=True)
class Layout:
    """Where records of one layout keep their turns.

    Either ``each`` names an array with one struct a turn, whose fields ``role``
    and ``text`` hold its parts, or ``parts`` lists the turns in order: a role
    and the fields whose filled texts make up the turn, joined by blank lines.
    ``may`` lists further fields that records of this layout can fill; those
    that are in neither ``parts`` nor ``each`` are ignored.
    """

    name: str
    each: str | None = None
    role: str = "role"
    text: str = "content"
    roles: dict[str, str] = field(default_factory=dict)
    parts: tuple[tuple[str, tuple[str, ...]], ...] = ()
    may: tuple[str, ...] = ()

    def fingerprints(self) -> list[str]:
        """Every set of paths that marks this layout, as the text that is hashed."""
        if self.each:
            inner = (f"{self.each}[].{self.role}", f"{self.each}[].{self.text}")
            needed, optional = (f"{self.each}[]",), (*inner, *self.may)
        else:
            optional = self.may
            needed = tuple(f for _, fields in self.parts for f in fields if f not in self.may)
        return [
            " ".join(sorted((*needed, *chosen))) for size in range(len(optional), -1, -1) for chosen in combinations(optional, size)
        ]


SYSTEM = ("system", ("system",))
LAYOUTS = (
    Layout("messages", each="messages", may=("prompt",)),
    Layout("exchanges", each="conversations", role="from", text="value", roles={"human": "user", "gpt": "assistant"}, parts=(SYSTEM,), may=("system",)),
    Layout("instruction", parts=(SYSTEM, ("user", ("instruction", "input")), ("assistant", ("output",))), may=("system", "input")),
    Layout("prompt", parts=(SYSTEM, ("user", ("prompt",)), ("assistant", ("response",))), may=("system",)),
    Layout("completion", parts=(("user", ("prompt",)), ("assistant", ("completion",)))),
)


def gathered(rows: DataFrame) -> DataFrame:
    """(conv_id, messages) from a table with one row a turn: conv_id, turn, role, text.

    Turns are ordered by number, those without one last; equal numbers by role
    and text.  Repeated rows are repeated turns.
    """
    turn = F.struct(F.col("turn").isNull().alias("unnumbered"), "turn", "role", F.col("text").alias("content"))
    ordered = F.array_sort(F.collect_list(turn))
    return rows.groupBy("conv_id").agg(F.transform(ordered, lambda t: F.struct(t["role"].alias("role"), t["content"].alias("content"))).alias("messages"))


def canonical_turns(records: DataFrame, key: str = "conv_id", layouts: tuple[Layout, ...] = LAYOUTS) -> DataFrame:
    """(key, fingerprint, layout, turns) for every record; turns is an array of (role, text).

    Only the fields that ``layouts`` name are read, if they have the expected
    type; other columns change nothing.  Null roles and texts are empty, null
    elements of a list are no turns.  A record whose fingerprint belongs to no
    layout keeps its row, with a null layout and no turns, so that the
    fingerprints still without a layout can be counted.
    """
    filled = _filled(records, layouts)
    paths = F.concat_ws(" ", *[F.when(there, F.lit(path)) for path, there in sorted(filled.items())])
    named: dict[str, str] = {}
    for layout in layouts:
        for paths_of_layout in layout.fingerprints():
            named.setdefault(paths_of_layout, layout.name)
    marked = records.withColumns({"__fingerprint": F.xxhash64(paths)})
    chosen = F.coalesce(*[F.when(F.col("__fingerprint") == F.xxhash64(F.lit(p)), F.lit(name)) for p, name in named.items()])
    marked = marked.withColumns({"__layout": chosen})
    available = [layout for layout in layouts if all(p in filled for p in layout.fingerprints()[-1].split(" "))]
    turns = [F.when(F.col("__layout") == layout.name, _turns(layout, filled)) for layout in available]
    return marked.select(
        F.col(key),
        F.col("__fingerprint").alias("fingerprint"),
        F.col("__layout").alias("layout"),
        F.coalesce(*turns, F.array().cast(f"array<{TURN}>")).alias("turns"),
    )


def _filled(records: DataFrame, layouts: tuple[Layout, ...]) -> dict[str, Column]:
    """For each path that a layout names and the table has: whether a record fills it."""
    types = {f.name: f.dataType for f in records.schema}
    found: dict[str, Column] = {}
    for layout in layouts:
        for name in {f for _, fields in layout.parts for f in fields} | set(layout.may):
            if isinstance(types.get(name), T.StringType):
                found[name] = F.col(f"`{name}`").isNotNull()
        kind = types.get(layout.each)
        if isinstance(kind, T.ArrayType) and isinstance(kind.elementType, T.StructType):
            found[f"{layout.each}[]"] = F.col(layout.each).isNotNull()
            for inner in kind.elementType:
                if inner.name in (layout.role, layout.text) and isinstance(inner.dataType, T.StringType):
                    found[f"{layout.each}[].{inner.name}"] = _any_filled(layout.each, inner.name)
    return found


def _any_filled(array: str, name: str) -> Column:
    return F.exists(array, lambda element: element[name].isNotNull())


def _turns(layout: Layout, filled: dict[str, Column]) -> Column:
    """The turns of a record of this layout."""
    turn = lambda role, text: F.struct(F.coalesce(role, F.lit("")).alias("role"), F.coalesce(text, F.lit("")).alias("text"))
    lists = []
    for role, fields in layout.parts:
        texts = [F.nullif(F.col(f), F.lit("")) if len(fields) > 1 else F.col(f) for f in fields if f in filled]
        if texts:
            lists.append(F.when(F.coalesce(*[filled[f] for f in fields if f in filled]), F.array(turn(F.lit(role), F.concat_ws("\n\n", *texts)))))
    if layout.each:
        part = lambda t, name: t[name] if f"{layout.each}[].{name}" in filled else F.lit(None).cast("string")
        named = lambda role: F.coalesce(*[F.when(role == theirs, F.lit(ours)) for theirs, ours in layout.roles.items()], role)
        there = F.filter(layout.each, lambda t: t.isNotNull())
        lists.append(F.transform(there, lambda t: turn(named(part(t, layout.role)), part(t, layout.text))))
    return F.flatten(F.array_compact(F.array(*lists)))


def formatted(conversations: DataFrame) -> DataFrame:
    """Adds ``segments`` (text, loss) and ``formatted``, the segments' texts in one piece, to rows with ``turns``.

    A model is trained on the segments with ``loss``: what assistants say,
    without the marks around it.
    """
    segment = lambda text, loss: F.struct(text.alias("text"), loss.alias("loss"))
    segments = F.transform(
        "turns",
        lambda t: F.array(
            segment(F.concat(F.lit(START), _escaped_role(t["role"]), F.lit("\n")), F.lit(False)),
            segment(F.regexp_replace(t["text"], r"<(\\*)\|", r"<\\$1|"), t["role"] == "assistant"),
            segment(F.lit(END), F.lit(False)),
        ),
    )
    return conversations.withColumn("segments", F.flatten(segments)).withColumn("formatted", F.array_join("segments.text", ""))


def parsed_turns(text: Column) -> Column:
    """The turns (role, text) that a formatted conversation holds."""
    ended = F.split(text, END.replace("|", r"\|"))
    started = F.transform(F.slice(ended, 1, F.size(ended) - 1), lambda t: F.substr(t, F.lit(len(START) + 1)))
    cut = lambda t, role: F.struct(_plain_role(role).alias("role"), plain_text(F.substr(t, F.length(role) + 2)).alias("text"))
    return F.transform(started, lambda t: cut(t, F.substring_index(t, "\n", 1)))


def plain_text(text: Column) -> Column:
    """A text as it was before the template escaped it."""
    return F.regexp_replace(text, r"<\\(\\*)\|", "<$1|")


def _escaped_role(role: Column) -> Column:
    """Roles end at the line's end and open no mark: those characters, and the percent sign, are written as in URLs."""
    return F.replace(F.replace(F.replace(role, F.lit("%"), F.lit("%25")), F.lit("\n"), F.lit("%0A")), F.lit("<"), F.lit("%3C"))


def _plain_role(role: Column) -> Column:
    return F.replace(F.replace(F.replace(role, F.lit("%3C"), F.lit("<")), F.lit("%0A"), F.lit("\n")), F.lit("%25"), F.lit("%"))


def training_summary(records: DataFrame) -> DataFrame:
    """What a formatted collection holds, read back from the formatted texts: one row a conversation.

    n_turns and turns_sha256 describe the turns, loss_chars and loss_sha256 what
    is trained on, formatted_chars the length in the template.
    """
    lines = F.transform("back", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    learned = F.transform(F.filter("segments", lambda s: s["loss"]), lambda s: plain_text(s["text"]))
    back = formatted(canonical_turns(records)).withColumns({"back": parsed_turns(F.col("formatted")), "learned": F.array_join(learned, "")})
    return back.select(
        "conv_id",
        F.size("back").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
        "layout",
    )
