"""Conversation repair: the cheapest edits that give each conversation a legal order of roles.

A legal conversation is empty, or an optional system turn followed by pairs of a user and
an assistant turn. Edits are found by Knuth's lightest derivation: "the first i turns are
repaired and the last role is q" is an item, each edit deduces a further item from an item
and the next turn, and an agenda finalises items by rising weight. A weight is the pair of
cost and edit letters so far. Every deduction adds a cost of zero or more and letters at the
end, so no item outweighs what follows from it, and the first weight popped is the lightest.

Long conversations are cut into parts. A part is solved for every role that can stand before
it; how parts follow each other is again a lightest derivation, with one letter per part.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from functools import lru_cache
from heapq import heappop, heappush

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from contrail.llm.tables import stored

BLANKS = " \t\n\x0b\x0c\r"
DELETE, REROLE, INSERT, TRUNCATED = 2, 1, 5, 5
EMPTY_SHA256 = hashlib.sha256().hexdigest()

# Turns of a part, as a power of two.
PART_BITS = 10

# Last role that was kept: none yet, system, user or assistant. What may follow, and what a new or changed role is.
NONE, SYSTEM, USER, ASSISTANT = range(4)
FOLLOWS = {(NONE, "s"): SYSTEM, (NONE, "u"): USER, (SYSTEM, "u"): USER, (USER, "a"): ASSISTANT, (ASSISTANT, "u"): USER}
WANTED = {NONE: "u", SYSTEM: "u", USER: "a", ASSISTANT: "u"}
ROLES = {"u": "user", "a": "assistant"}
# Roles still to be inserted at the end of a conversation.
MISSING = {NONE: "", SYSTEM: "ua", USER: "a", ASSISTANT: ""}

WAYS = "array<struct<before: int, after: int, cost: bigint, letter: string>>"
ROUTES = "array<struct<head: bigint, before: int, after: int, closes: boolean>>"
SCRIPTS = "array<struct<at: int, edit: string, role: string>>"

Item = tuple[int, int]


def lightest(start: Item, deduce: Callable[[Item], Iterator[tuple[Item, int, str]]], goal: Item | None = None) -> dict[Item, tuple[int, str]]:
    """Lightest (cost, letters) of each item that can be derived from ``start``, or of those up to ``goal``."""
    agenda, final = [(0, "", start)], {}
    while agenda:
        cost, letters, item = heappop(agenda)
        if item in final:
            continue
        final[item] = cost, letters
        if item == goal:
            break
        for to, more, letter in deduce(item):
            if to not in final:
                heappush(agenda, (cost + more, letters + letter, to))
    return final


def _edits_of(codes: str) -> Callable[[Item], Iterator[tuple[Item, int, str]]]:
    """Deductions over turns: d must go; else the initial of the role, as a capital if the text is cut off."""
    def deduce(item: Item) -> Iterator[tuple[Item, int, str]]:
        i, last = item
        if i == len(codes):
            return
        code, new = codes[i], FOLLOWS[last, WANTED[last]]
        if code != "d":
            extra = TRUNCATED if code.isupper() else 0
            if (last, code.lower()) in FOLLOWS:
                yield (i + 1, FOLLOWS[last, code.lower()]), extra, "K"
            yield (i + 1, new), extra + REROLE, "R"
        yield (i + 1, last), DELETE, "D"
        yield (i, new), INSERT, "I"

    return deduce


@lru_cache(1 << 15)
def _passages(codes: str, first: bool) -> list[dict]:
    """Ways through a part: last role before and after it, cost, and place of the letters among ways from the same role."""
    out = []
    for before in [NONE] if first else range(4):
        final = lightest((0, before), _edits_of(codes))
        ends = sorted((final[len(codes), after][1], after) for after in range(4) if (len(codes), after) in final)
        out += [{"before": before, "after": after, "cost": final[len(codes), after][0], "letter": str(k)}
                for k, (_, after) in enumerate(ends)]
    return out


def _route(parts: list[list[dict]]) -> list[tuple[int, int]]:
    """Last roles before and after each part on the lightest way through all of them."""
    end = (len(parts) + 1, NONE)

    def deduce(item: Item) -> Iterator[tuple[Item, int, str]]:
        k, last = item
        if k == len(parts):
            yield end, INSERT * len(MISSING[last]), ""
        elif k < len(parts):
            for way in parts[k]:
                if way["before"] == last:
                    yield (k + 1, way["after"]), way["cost"], way["letter"]

    letters, last, out = lightest((0, NONE), deduce, end)[end][1], NONE, []
    for ways, letter in zip(parts, letters):
        after = next(w["after"] for w in ways if w["before"] == last and w["letter"] == letter)
        out.append((last, after))
        last = after
    return out


@lru_cache(1 << 15)
def _script(codes: str, before: int, after: int, closes: bool) -> list[dict]:
    """Edits of a part in order: the turn that each concerns (none for a new one), its letter and a new role."""
    goal = (len(codes), after)
    letters = lightest((0, before), _edits_of(codes), goal)[goal][1]
    at, last, out = 0, before, []
    for letter in letters + "I" * len(MISSING[after]) * closes:
        role = WANTED[last] if letter in "RI" else codes[at].lower()
        out.append({"at": None if letter == "I" else at, "edit": letter, "role": ROLES[role] if letter in "RI" else None})
        last = last if letter == "D" else FOLLOWS[last, role]
        at += letter != "I"
    return out


def _ways(codes: pa.Array, first: pa.Array) -> pa.Array:
    kind = pa.list_(pa.struct([("before", pa.int32()), ("after", pa.int32()), ("cost", pa.int64()), ("letter", pa.string())]))
    return pa.array([_passages(*x) for x in zip(codes.to_pylist(), first.to_pylist())], kind)


def _routes(parts: pa.Array) -> pa.Array:
    kind = pa.list_(pa.struct([("head", pa.int64()), ("before", pa.int32()), ("after", pa.int32()), ("closes", pa.bool_())]))
    return pa.array([[{"head": p["head"], "before": a, "after": b, "closes": p is x[-1]} for p, (a, b) in zip(x, _route([p["ways"] for p in x]))]
                     for x in parts.to_pylist()], kind)


def _scripts(codes: pa.Array, before: pa.Array, after: pa.Array, closes: pa.Array) -> pa.Array:
    kind = pa.list_(pa.struct([("at", pa.int32()), ("edit", pa.string()), ("role", pa.string())]))
    return pa.array([_script(*x) for x in zip(*(c.to_pylist() for c in (codes, before, after, closes)))], kind)


def _ordered(turns: DataFrame) -> DataFrame:
    """Distinct turns with their number of copies, first fault, and ``place``, which rises through each conversation.

    Copies are counted before anything is shuffled, and a sort by ranges spreads a long conversation over tasks.
    """
    rows = turns.groupBy("conv", "turn", "role", "text").agg(F.count("*").alias("copies"))
    rows = rows.orderBy("conv", F.col("turn").asc_nulls_first(), "role", "text")
    same = F.md5(F.concat(F.md5("role"), "text"))
    rows = stored(rows.select("*", same.alias("same"), F.monotonically_increasing_id().alias("place")), "turns")
    again = rows.groupBy("conv", "same").agg(F.min("place").alias("earliest"), F.count("*").alias("n")).where("n > 1").drop("n")
    end = F.substring(F.rtrim("text", F.lit(BLANKS)), -1, 1)
    fault = (F.when(end == "", "blank").when(F.col("place") > F.col("earliest"), "duplicate")
             .when(~end.isin(*".!?"), "truncated"))
    return rows.join(again, ["conv", "same"], "left").select("conv", "place", "turn", "role", "text", "copies", fault.alias("fault"))


def _code(fault: Column, role: Column) -> Column:
    initial = F.substring(role, 1, 1)
    initial = F.when(initial.isin(*"sua"), initial).otherwise("x")
    return F.when(fault.isin("blank", "duplicate"), "d").when(fault == "truncated", F.upper(initial)).otherwise(initial)


def repair_turns(turns: DataFrame, conv_id: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """The cheapest edits that make every conversation legal, one row per edit.

    Turns go by ``turn`` (nulls first), then role and text. Roles count by their initials
    s, u and a; any other must be changed or deleted. K keeps a turn (0), R makes it a user
    or assistant turn (1), D deletes it (2), I inserts a user or assistant turn without text (5).
    Blank turns and those that repeat role and text of an earlier one must be deleted. A turn
    whose text doesn't end in . ! or ? costs 5 more unless it is deleted. Among equally cheap
    edits the letters that sort first win.
    A null role or text counts as empty. Repeated rows are one row here: ``copies`` says how
    many there are, of which all but the first are deleted. An empty table gives an empty one.
    Returns ``conv_id``, ``position`` (order in the conversation, with gaps), ``edit``, ``fault``
    (blank, duplicate, truncated or null), ``cost``, ``copies``, ``turn``, ``old_role``, ``role``, ``text``.
    """
    filled = lambda c: F.coalesce(F.col(c), F.lit(""))
    rows = stored(_ordered(turns.select(F.struct(F.col(conv_id).alias("id")).alias("conv"), F.col(turn).alias("turn"),
                                        filled(role).alias("role"), filled(text).alias("text"))), "faults")
    parts = rows.groupBy("conv", F.shiftright("place", PART_BITS).alias("part")).agg(
        F.array_sort(F.collect_list(F.struct("place", _code(F.col("fault"), F.col("role")).alias("code")))).alias("rows"))
    parts = stored(parts.select("conv", F.col("rows")[0]["place"].alias("head"), F.col("rows.place").alias("places"),
                                F.array_join("rows.code", "").alias("codes")), "parts")

    first = F.col("head") == F.min("head").over(Window.partitionBy("conv"))
    ways = parts.select("conv", "head", "codes", first.alias("first")).select("conv", "head", F.arrow_udf(_ways, WAYS)("codes", "first").alias("ways"))
    routes = ways.groupBy("conv").agg(F.sort_array(F.collect_list(F.struct("head", "ways"))).alias("parts"))
    routes = routes.select(F.inline(F.arrow_udf(_routes, ROUTES)("parts")))

    scripts = F.arrow_udf(_scripts, SCRIPTS)("codes", "before", "after", "closes")
    edits = parts.join(routes, "head").select("conv", "head", "places", F.posexplode(scripts).alias("step", "e"))
    edits = edits.select("conv", (F.shiftright("head", PART_BITS) * (4 << PART_BITS) + F.col("step")).alias("position"),
                         F.get("places", F.col("e.at")).alias("place"), "e.edit", F.col("e.role").alias("new_role"))
    rows = rows.select("place", "turn", F.col("role").alias("old_role"), "text", "copies", "fault")
    cost = F.create_map(*[F.lit(x) for x in ("K", 0, "R", REROLE, "D", DELETE, "I", INSERT)])[F.col("edit")]
    cost += F.when((F.col("fault") == "truncated") & (F.col("edit") != "D"), TRUNCATED).otherwise(0)
    copies = F.coalesce("copies", F.lit(1))
    return edits.join(rows, "place", "left").select(
        F.col("conv.id").alias("conv_id"), "position", "edit", "fault", (cost + DELETE * (copies - 1)).alias("cost"), copies.alias("copies"),
        "turn", "old_role", F.coalesce("new_role", "old_role").alias("role"), F.coalesce("text", F.lit("")).alias("text"))


class _Summary:
    """Figures of one conversation, gathered edit by edit in order."""

    def __init__(self, conv_id):
        self.out = dict.fromkeys(("gaps", "blank", "duplicate", "truncated", "illegal", "cost"), 0) | {"conv_id": conv_id}
        self.letters, self.hash, self.role, self.turn, self.lines = [], hashlib.sha256(), None, None, 0

    def add(self, edit: str, fault: str | None, cost: int, copies: int, turn: int | None, old_role: str | None, role: str, text: str) -> None:
        out = self.out
        out["cost"] += cost
        self.letters.append(edit + "D" * (copies - 1))
        if fault:
            out[fault] += 1
        out["blank" if fault == "blank" else "duplicate"] += copies - 1
        if edit != "I":
            if turn is not None and self.turn is not None and turn != self.turn:
                out["gaps"] += turn - self.turn - 1
            self.turn = self.turn if turn is None else turn
            if self.role is not None:
                out["illegal"] += self.role[:1] + old_role[:1] not in ("su", "ua", "au")
            out["illegal"] += copies - 1
            self.role = old_role
        if edit != "D":
            self.hash.update(("\n" * (self.lines > 0) + f"{role}:{text}").encode())
            self.lines += 1

    def row(self) -> dict:
        return self.out | {"audit": "".join(self.letters), "repaired_sha256": self.hash.hexdigest()}


def summarize_repairs(edits: DataFrame) -> DataFrame:
    """One row per conversation from the edits of ``repair_turns``.

    ``gaps`` (turn numbers missing between the first and the last), ``blank``, ``duplicate``,
    ``truncated`` (turns by their first fault), ``illegal`` (neighbours whose roles can't follow
    each other), ``cost``, ``audit`` (letters of the edits in order) and ``repaired_sha256``, of
    the repaired turns as lines role:text. Edits stream through a task in order, so texts of a
    long conversation are never held together.
    """
    names = ["edit", "fault", "cost", "copies", "turn", "old_role", "role", "text"]
    figures = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
    key = edits.schema["conv_id"].dataType.simpleString()
    schema = f"conv_id {key}, {', '.join(f'{x} bigint' for x in figures)}, audit string, repaired_sha256 string"

    def summarize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, kind = None, None
        for batch in batches:
            done, ids = [], batch.column("conv_id")
            kind = kind or pa.schema([("conv_id", ids.type), *((x, pa.int64()) for x in figures), ("audit", pa.string()), ("repaired_sha256", pa.string())])
            for conv_id, *values in zip(ids.to_pylist(), *(batch.column(x).to_pylist() for x in names)):
                if now is None or now.out["conv_id"] != conv_id:
                    done += [now.row()] if now else []
                    now = _Summary(conv_id)
                now.add(*values)
            yield pa.RecordBatch.from_pylist(done, kind)
        if now:
            yield pa.RecordBatch.from_pylist([now.row()], kind)

    rows = edits.select("conv_id", "position", *names).repartition("conv_id").sortWithinPartitions("conv_id", "position")
    return rows.mapInArrow(summarize, schema)
