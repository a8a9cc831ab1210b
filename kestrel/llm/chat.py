"""Chat rendering with minimum-cost repair of turn roles.

Legal chats open with at most one system turn, then alternate user and
assistant and end with the assistant. Broken ones are repaired at the least
total cost: a turn may join the one before it, change its role, or have empty
turns put before it. Dynamic programming over the last role so far finds the
cheapest way; the repaired turns are then rendered one by one.

A conversation streams through its task in turn order. Whenever all ways that
are still open agree on their first part, that part is put out, so memory holds
some hundred turns however long a conversation is.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.llm.common import read_table

ROLES = ("system", "user", "assistant")
FOLLOWS = {None: ("system", "user"), "system": ("user",), "user": ("assistant",), "assistant": ("user",)}
LAST = "assistant"
MERGE, RELABEL, INSERT = 1.0, 2.0, 3.0
SETTLE = 256  # turns between searches for a settled part
TURN_BREAK = "\n\n"

SCHEMA = ("conv_id {}, position long, role string, text string, n_merged int, relabelled boolean, "
          "inserted boolean, rendered string")
COLUMNS = ["conv_id", "position", "role", "text", "n_merged", "relabelled", "inserted", "rendered"]


def _fillers() -> dict[tuple[str | None, str], tuple[str, ...]]:
    """Fewest empty turns that make a role legal after another."""
    found = {}
    for state in FOLLOWS:
        ways = [(role, ()) for role in FOLLOWS[state]]
        for role, before in ways:
            if (state, role) not in found:
                found[state, role] = before
                ways += [(after, (*before, role)) for after in FOLLOWS[role]]
    return found


FILLERS = _fillers()


def _steps(role: str | None) -> list[tuple[str | None, str, float, tuple]]:
    """(state, next state, cost, action) for a turn of this role."""
    steps = [(state, state, MERGE + RELABEL * (role != state), ("merge", state, ()))
             for state in ROLES]
    steps += [(state, to, RELABEL * (role != to) + INSERT * len(empty), ("turn", to, empty))
              for (state, to), empty in FILLERS.items()]
    return steps


STEPS = {role: _steps(role) for role in (*ROLES, None)}


class _Chat:
    """The cheapest repairs of the turns seen so far of one conversation."""

    def __init__(self, conv_id) -> None:
        self.conv_id = conv_id
        self.ways: dict[str | None, tuple[float, tuple | None]] = {None: (0.0, None)}  # cost, linked actions
        self.unsettled = 0
        self.position = 0
        self.turn: dict | None = None  # the last settled turn, which later ones may still join

    def add(self, role: str | None, text: str) -> Iterator[dict]:
        best: dict[str | None, tuple[float, tuple | None]] = {}
        for state, to, cost, action in STEPS[role if role in ROLES else None]:
            if state in self.ways:
                total = self.ways[state][0] + cost
                if to not in best or total < best[to][0]:
                    best[to] = (total, (self.ways[state][1], action, role, text))
        self.ways = best
        self.unsettled += 1
        if self.unsettled % SETTLE == 0:
            yield from self.settle()

    @staticmethod
    def _path(link: tuple | None) -> list[tuple]:
        path = []
        while link is not None:
            path.append(link)
            link = link[0]
        return path[::-1]

    def settle(self) -> Iterator[dict]:
        """Put out what all open ways agree on."""
        paths = {state: self._path(link) for state, (_, link) in self.ways.items()}
        shared = 0
        for links in zip(*paths.values(), strict=True):
            if any(link is not links[0] for link in links):
                break
            shared += 1
        if shared:
            done = next(iter(paths.values()))[:shared]
            for state, path in paths.items():
                link = None
                for _, *rest in path[shared:]:
                    link = (link, *rest)
                self.ways[state] = (self.ways[state][0], link)
            # ways that parted stay apart as links of their own; they can only meet again in later turns
            yield from self._render(done)

    def _render(self, path: list[tuple]) -> Iterator[dict]:
        for _, (kind, to, empty), role, text in path:
            if kind == "merge":
                self.turn["text"] = TURN_BREAK.join(t for t in (self.turn["text"], text) if t)
                self.turn["n_merged"] += 1
                self.turn["relabelled"] |= role != to
                continue
            for filler in empty:
                yield from self._next(filler, "", False, True)
            yield from self._next(to, text, role != to, False)

    def _next(self, role: str, text: str, relabelled: bool, inserted: bool) -> Iterator[dict]:
        if self.turn is not None:
            yield self._done()
        self.turn = {"conv_id": self.conv_id, "position": self.position, "role": role, "text": text,
                     "n_merged": 0, "relabelled": relabelled, "inserted": inserted}
        self.position += 1

    def _done(self) -> dict:
        return {**self.turn, "rendered": f"<|{self.turn['role']}|>\n{self.turn['text']}<|end|>\n"}

    def end(self) -> Iterator[dict]:
        def closing(state: str | None) -> tuple[str, ...]:
            return () if state in (None, LAST) else (*FILLERS[state, LAST], LAST)

        state = min(self.ways, key=lambda s: self.ways[s][0] + INSERT * len(closing(s)))
        yield from self._render(self._path(self.ways[state][1]))
        for filler in closing(state):
            yield from self._next(filler, "", False, True)
        if self.turn is not None:
            yield self._done()


def repair(turns: list[tuple[str | None, str | None]]) -> list[dict]:
    """The repaired turns of one conversation given as (role, text)."""
    chat = _Chat(None)
    out = [row for role, text in turns for row in chat.add(role, text or "")]
    return out + list(chat.end())


def _stream(id_type: pa.DataType):
    schema = pa.schema([("conv_id", id_type), ("position", pa.int64()), ("role", pa.string()), ("text", pa.string()),
                        ("n_merged", pa.int32()), ("relabelled", pa.bool_()), ("inserted", pa.bool_()),
                        ("rendered", pa.string())])

    def stream(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chat, rows = None, []
        for batch in batches:
            for conv_id, role, text in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "role", "text")), strict=True):
                if chat is None or conv_id != chat.conv_id:
                    if chat is not None:
                        rows.extend(chat.end())
                    chat = _Chat(conv_id)
                rows.extend(chat.add(role, text or ""))
                if len(rows) >= 2000:
                    yield pa.RecordBatch.from_pylist(rows, schema=schema)
                    rows = []
        if chat is not None:
            rows.extend(chat.end())
            yield pa.RecordBatch.from_pylist(rows, schema=schema)
    return stream


def repaired_chats(turns: DataFrame, id_col: str, turn_col: str, role_col: str, text_col: str) -> DataFrame:
    """Repaired and rendered turns of all conversations, one row for each turn.

    Turns are taken in order of ``turn_col``, ties by role and text; a null turn
    number comes last. Roles count without case and outer blanks; a role other
    than system, user and assistant, or a null one, is always relabelled. Turns
    with a null id form one conversation. Null texts count as empty.
    """
    rows = turns.select(F.col(id_col).alias("conv_id"), F.col(turn_col).alias("turn"),
                        F.lower(F.btrim(role_col)).alias("role"), F.col(text_col).cast("string").alias("text"))
    kind = rows.schema["conv_id"].dataType
    from pyspark.sql.pandas.types import to_arrow_type
    return (rows.repartition("conv_id")
            .sortWithinPartitions("conv_id", F.asc_nulls_last("turn"), "role", "text").drop("turn")
            .mapInArrow(_stream(to_arrow_type(kind)), SCHEMA.format(kind.simpleString())))


def chat_turns(spark: SparkSession, folder: str) -> DataFrame:
    """Repair and render all conversations."""
    return repaired_chats(read_table(spark, folder, "conversations"), "conv_id", "turn", "role", "text")
