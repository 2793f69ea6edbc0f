"""Repair of damaged conversations by the cheapest edits.

Roles must follow the pattern ``(s?(ua)+)?`` by their initials: perhaps a system message,
then user and assistant in turn.  A node is a place between two messages and what came
before it: nothing, system, user or assistant.  Arcs are edits: Delete, Insert, Keep, Rerole.

1. Costs to the end are computed from the last message to the first, for all
   conversations of a batch at once.
2. Arcs on cheapest ways remain.  Nodes are ranked by the least audit (letters of the
   edits) of length 1, 2, 4, 8 ... that leaves them; a pointer to where that audit ends is
   doubled along.  Arcs with the least letter and rank lead along the least audit.

Conversations of many messages are cut into blocks.  A block's costs between its four
states at either side make up a small table; tables are joined from the last block to
the first, then each block is solved by itself.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from stresspanel.llm.near_duplicates import Tables
from stresspanel.session import scratch_path

DELETE, INSERT, REROLE, CUT_OFF = 4, 3, 3, 3  # costs; an undeleted text without an end adds the last
NEVER = 1 << 40
START, SYSTEM, USER, ASSISTANT = range(4)  # states: what the last message was
FOLLOWING = np.array([USER, USER, ASSISTANT, USER])  # role of an inserted or changed message after each state
KEPT = {"s": [SYSTEM, -1, -1, -1], "u": [USER, USER, -1, USER], "a": [-1, -1, ASSISTANT, -1]}  # state after a kept message, -1 where it can't follow
LETTERS = " DIKR"  # the blank marks the end
DONE = np.array([0, NEVER, NEVER, 0])
SPACE = " \t\n\x0b\f\r"


def kept_states(initials: list[str]) -> np.ndarray:
    return np.array([KEPT.get(x, [-1] * 4) for x in initials], np.int64).reshape(-1, 4)


def costs_to_end(first: np.ndarray, kept: np.ndarray, useless: np.ndarray, cut_off: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Least cost from each node: a row of four states for every message, and one for every conversation's end.

    Messages of conversation ``c`` are ``first[c]:first[c + 1]``; ``ends`` has the costs after its last one.
    """
    costs = np.empty((len(kept) + len(ends), 4), np.int64)

    def with_inserts(values: np.ndarray) -> np.ndarray:
        for _ in range(2):
            values = np.minimum(values, INSERT + values[:, FOLLOWING])
        return values

    lengths = np.diff(first)
    longest_first = np.argsort(-lengths, kind="stable")
    costs[first[1:] + np.arange(len(ends))] = with_inserts(ends)
    open_at = np.searchsorted(-lengths[longest_first], -np.arange(lengths.max(initial=0)), side="left")
    for back, amount in enumerate(open_at):
        some = longest_first[:amount]
        message = first[some + 1] - 1 - back
        after = costs[message + some + 1]
        price = (CUT_OFF * cut_off[message])[:, None]
        stay = np.where(kept[message] >= 0, np.take_along_axis(after, np.maximum(kept[message], 0), 1), NEVER)
        change = np.where(useless[message][:, None], NEVER, np.minimum(stay, REROLE + after[:, FOLLOWING]) + price)
        costs[message + some] = with_inserts(np.minimum(after + DELETE, change))
    return costs


def least_audits(letters: np.ndarray, targets: np.ndarray) -> list[np.ndarray]:
    """Pointers 1, 2, 4 ... letters along the least audit of each node.

    ``letters`` and ``targets`` have a row for each kind of arc; arcs that a node lacks have a large letter.
    """
    nodes = np.arange(letters.shape[1])
    choice = letters.argmin(axis=0)
    while True:
        jumps, rank = [targets[choice, nodes]], letters[choice, nodes]
        while not np.array_equal(jumps[-1], following := jumps[-1][jumps[-1]]):
            rank = np.unique(rank * (len(nodes) + len(LETTERS)) + rank[jumps[-1]], return_inverse=True)[1]
            jumps.append(following)
        order = letters * (len(nodes) + len(LETTERS)) + rank[targets]
        if (order[choice, nodes] == order.min(axis=0)).all():
            return jumps
        choice = order.argmin(axis=0)  # arcs that share a letter


def solve(first: np.ndarray, initials: list[str], useless: np.ndarray, cut_off: np.ndarray, ends: np.ndarray, starts: np.ndarray) -> list[tuple[int, str, int]]:
    """(cost, audit, last state) of conversation ``c`` from each state in ``starts``: pairs (c, state), ordered by c."""
    kept = kept_states(initials)
    costs = costs_to_end(first, kept, useless, cut_off, ends)
    places, of = len(costs), np.repeat(np.arange(len(ends)), np.diff(first) + 1)
    last = np.zeros(places, bool)
    last[first[1:] + np.arange(len(ends))] = True
    message = np.minimum(np.arange(places) - of, max(0, len(kept) - 1))
    node = np.arange(places * 4).reshape(-1, 4)
    after, onward = np.roll(costs, -1, axis=0), np.roll(node, -1, axis=0)
    if len(kept):
        barred, price, state = useless[message][:, None], (CUT_OFF * cut_off[message])[:, None], kept[message]
    else:
        barred, price, state = np.ones((places, 1), bool), np.zeros((places, 1), np.int64), np.full((places, 4), -1)
    follow = np.maximum(state, 0)
    arcs = [  # what an edit leads to, its cost from here, and where it is possible
        (node, ends[of], last[:, None]),
        (onward, after + DELETE, ~last[:, None]),
        (node[:, FOLLOWING], costs[:, FOLLOWING] + INSERT, True),
        (np.take_along_axis(onward, follow, 1), np.take_along_axis(after, follow, 1) + price, ~last[:, None] & ~barred & (state >= 0)),
        (onward[:, FOLLOWING], after[:, FOLLOWING] + REROLE + price, ~last[:, None] & ~barred),
    ]
    letters = np.array([np.where((cost == costs) & possible, k, len(LETTERS)).ravel() for k, (_, cost, possible) in enumerate(arcs)])
    jumps = least_audits(letters, np.array([target.ravel() for target, _, _ in arcs]))
    letter = letters.min(axis=0)

    begin = node[first[:-1] + np.arange(len(ends))][starts[:, 0], starts[:, 1]]
    path, step, owner = begin, np.zeros(len(begin), np.int64), np.arange(len(begin))
    for k, jump in enumerate(jumps):
        there = jump[path]
        path, step, owner = np.concatenate([path, there]), np.concatenate([step, step + (1 << k)]), np.concatenate([owner, owner])
        inside = letter[path] > 0
        path, step, owner = path[inside], step[inside], owner[inside]
    order = np.lexsort((step, owner))
    text = np.frombuffer(LETTERS.encode(), np.uint8)[letter[path[order]]].tobytes().decode()
    cuts = np.searchsorted(owner[order], np.arange(len(begin) + 1))
    exits = jumps[-1][begin] % 4
    return [(int(costs.ravel()[b]), text[i:j], int(e)) for b, i, j, e in zip(begin, cuts[:-1], cuts[1:], exits, strict=True)]


def repaired(audit: str, state: int, roles: list, texts: list) -> list[dict]:
    """The messages that the edits of ``audit`` leave, from ``state`` on."""
    out, k = [], 0
    for letter in audit:
        if letter == "K":
            state = KEPT[roles[k][0]][state]
            out.append({"role": roles[k], "text": texts[k]})
        elif letter != "D":
            state = int(FOLLOWING[state])
            out.append({"role": "user" if state == USER else "assistant", "text": texts[k] if letter == "R" else ""})
        k += letter != "I"
    return out


def illegal_pairs(initials: list[str]) -> int:
    return sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:], strict=False))


RESULT = "part long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, messages array<struct<role string, text string>>"


def short_conversations(rows: DataFrame) -> DataFrame:
    """One row for each conversation; ``rows`` come sorted, and no conversation is spread over tasks."""
    kind = rows.schema["conv"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting = None
        for batch in batches:
            table = pa.Table.from_batches([batch])
            waiting = table if waiting is None else pa.concat_tables([waiting, table])
            names = waiting["conv"].to_pylist()
            start = next((k for k in range(len(names), 0, -1) if names[k - 1] != names[-1]), 0)  # the last one may go on
            if start:
                yield repair(waiting.slice(0, start))
                waiting = waiting.slice(start)
        if waiting is not None and len(waiting):
            yield repair(waiting)

    def repair(table: pa.Table) -> pa.RecordBatch:
        names, roles, texts = (table[name].to_pylist() for name in ("conv", "role", "text"))
        blank, cut_off = (table[name].to_numpy() for name in ("blank", "cut_off"))
        first = np.array([k for k in range(len(names)) if not k or names[k] != names[k - 1]] + [len(names)])
        of = np.repeat(np.arange(len(first) - 1), np.diff(first))
        keys = np.stack([of, table["h"].to_numpy(), table["i"].to_numpy()], axis=1)
        again = np.ones(len(names), bool)
        again[np.unique(keys, axis=0, return_index=True)[1]] = False
        again &= ~blank
        cut_off = cut_off & ~again & ~blank
        initials = [(role or " ")[0] for role in roles]
        amount = len(first) - 1
        solved = solve(first, initials, blank | again, cut_off, np.tile(DONE, (amount, 1)), np.stack([np.arange(amount), np.zeros(amount, np.int64)], axis=1))
        faults = [np.add.reduceat(x.astype(np.int64), first[:-1]) for x in (blank, again, cut_off)]
        parts = [slice(i, j) for i, j in zip(first[:-1], first[1:], strict=True)]
        columns = [pa.array([names[i] for i in first[:-1]], table.schema.field("conv").type), pa.nulls(amount, pa.int64()), *map(pa.array, faults),
                   pa.array([illegal_pairs(initials[p]) for p in parts], pa.int64()), pa.array([x[0] for x in solved], pa.int64()), pa.array([x[1] for x in solved]),
                   pa.array([repaired(x[1], START, roles[p], texts[p]) for x, p in zip(solved, parts, strict=True)], pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())])))]
        return pa.RecordBatch.from_arrays(columns, ["conv", *(x.split()[0] for x in RESULT.split(", ")[:8])])

    return rows.mapInArrow(run, f"conv {kind}, {RESULT}")


def long_conversations(rows: DataFrame, order: list[Column], block: int, tables: Tables) -> DataFrame:
    """One row for each block of a conversation: its rows are spread over tasks by their order."""
    kind = rows.schema["conv"].dataType.simpleString()
    placed = rows.withColumn("row", F.monotonically_increasing_id())  # splits equal rows
    placed = placed.repartitionByRange("conv", *order, "row").sortWithinPartitions("conv", *order, "row").drop("row")
    placed = tables.save(placed.withColumn("at", F.monotonically_increasing_id()).withColumn("part", F.expr(f"at div {block}")))
    first = placed.groupBy("conv", "h", "i").agg(F.min("at").alias("at")).select("at", F.lit(False).alias("again"))
    small = placed.select("conv", "part", "at", F.coalesce(F.substring("role", 1, 1), F.lit("")).alias("initial"), "blank", "cut_off").join(first, "at", "left")
    again = F.coalesce("again", F.lit(True)) & ~F.col("blank")
    small = tables.save(small.withColumn("again", again).withColumn("cut_off", F.col("cut_off") & ~again & ~F.col("blank")))

    def inputs(pdf: pd.DataFrame) -> tuple:
        pdf = pdf.sort_values("at")
        return [x or " " for x in pdf["initial"]], (pdf["blank"] | pdf["again"]).to_numpy(), pdf["cut_off"].to_numpy()

    def tabulate(pdf: pd.DataFrame) -> pd.DataFrame:
        """Costs from each state before a block to each state after it, and its faults."""
        initials, useless, cut_off = inputs(pdf)
        amount = len(pdf)
        first = np.arange(5) * amount
        ends = np.where(np.eye(4, dtype=bool), 0, NEVER)
        costs = costs_to_end(first, np.tile(kept_states(initials), (4, 1)), np.tile(useless, 4), np.tile(cut_off, 4), ends)
        return pd.DataFrame([{"conv": pdf["conv"].iloc[0], "part": pdf["part"].iloc[0], "costs": costs[first[:-1] + np.arange(4)].ravel().tolist(), "blank": int(pdf["blank"].sum()),
                              "duplicate": int(pdf["again"].sum()), "truncated": int(pdf["cut_off"].sum()), "illegal": illegal_pairs(initials), "edges": initials[0] + initials[-1]}])

    def join_costs(pdf: pd.DataFrame) -> pd.DataFrame:
        """Costs after each block; illegal pairs at the border of two blocks count for the later one."""
        pdf = pdf.sort_values("part").reset_index(drop=True)
        after, ends = DONE, []
        for costs in reversed(pdf["costs"].tolist()):
            ends.append(after.tolist())
            after = np.minimum(NEVER, (np.array(costs).reshape(4, 4) + after[:, None]).min(axis=0))
        edges = pdf["edges"].tolist()
        pdf["illegal"] += [0] + [illegal_pairs([a[1], b[0]]) for a, b in zip(edges, edges[1:], strict=False)]
        return pdf.assign(ends=ends[::-1]).drop(columns=["costs", "edges"])

    def solve_block(key: tuple, pdf: pd.DataFrame) -> pd.DataFrame:
        """Audit and last state from each state before the block."""
        initials, useless, cut_off = inputs(pdf)
        starts = np.stack([np.zeros(4, np.int64), np.arange(4)], axis=1)
        solved = solve(np.array([0, len(pdf)]), initials, useless, cut_off, np.array([pdf["ends"].iloc[0]]), starts)
        return pd.DataFrame([{"conv": key[0], "part": key[1], "from_cost": [x[0] for x in solved], "audits": [x[1] for x in solved], "exits": [x[2] for x in solved]}])

    def choose(pdf: pd.DataFrame) -> pd.DataFrame:
        """The state before each block, along the way from the start."""
        pdf, state, states = pdf.sort_values("part"), START, []
        for exits in pdf["exits"]:
            states.append(state)
            state = int(exits[state])
        return pdf[["conv", "part"]].assign(state=states)

    def build(key: tuple, pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("at")
        return pd.DataFrame([{"conv": key[0], "part": key[1], "messages": repaired(pdf["audit"].iloc[0], int(pdf["state"].iloc[0]), pdf["role"].tolist(), pdf["text"].tolist())}])

    parts, whole = ["conv", "part"], f"conv {kind}, part long"
    counts = "blank long, duplicate long, truncated long, illegal long"
    table = tables.save(small.groupBy(*parts).applyInPandas(tabulate, f"{whole}, costs array<long>, {counts}, edges string"))
    ends = tables.save(table.groupBy("conv").applyInPandas(join_costs, f"{whole}, {counts}, ends array<long>"))
    solved = small.join(ends.select(*parts, "ends"), parts).groupBy(*parts).applyInPandas(solve_block, f"{whole}, from_cost array<long>, audits array<string>, exits array<int>")
    solved = tables.save(solved)
    states = solved.select(*parts, "exits").groupBy("conv").applyInPandas(choose, f"{whole}, state int")
    # The cost from a block on, less that from the next one on, is the block's own.
    own = solved.join(states, parts).join(ends, parts).select(*parts, "state", "blank", "duplicate", "truncated", "illegal", F.expr("audits[state]").alias("audit"),
                                                             F.expr("from_cost[state] - ends[exits[state]]").alias("cost"))
    own = tables.save(own)
    messages = placed.select(*parts, "at", "role", "text").join(own.select(*parts, "state", "audit"), parts).groupBy(*parts).applyInPandas(
        build, f"{whole}, messages array<struct<role string, text string>>")
    return own.drop("state").join(messages, parts).select("conv", *(x.split()[0] for x in RESULT.split(", ")[:8]))


def repair_conversations(conversations: DataFrame, longest: int = 4096, folder: str | None = None) -> DataFrame:
    """Faults of each conversation and the messages after its cheapest repair.

    Messages (``conv_id``, ``turn``, ``role``, ``text``) are ordered by turn, null first,
    then by role and text.  The first fault of a message counts: ``blank`` without a
    character that is no white space, ``duplicate`` of role and text seen earlier,
    ``truncated`` without ``.``, ``!`` or ``?`` at its end.  ``illegal`` counts neighbours
    whose role initials don't follow each other.  Keeping a message costs nothing, a new role 3,
    a deletion 4 (blank and duplicate ones must go), an inserted empty message 3, and a
    truncated message that stays 3 more.  ``audit`` has the initials of the edits in
    order; of equally cheap ones it is the least.  ``messages`` are those that remain.

    A conversation of more than ``longest`` messages has a row for each ``part`` of at most
    as many; counts and costs add up, audits and messages follow each other.  Others
    have one row each, with a null ``part``.  A null text
    is blank, and a null role fits nowhere.  Repeated rows are duplicates; messages with a null
    ``conv_id`` form one conversation.  Other columns aren't read.  ``folder`` holds
    intermediate tables, as for near duplicates.
    """
    spark = conversations.sparkSession
    trimmed = F.rtrim(F.coalesce("text", F.lit("")), F.lit(SPACE))
    rows = conversations.select(F.col("conv_id").alias("conv"), "turn", "role", "text", (trimmed == "").alias("blank"), (~F.substring(trimmed, -1, 1).isin(*".!?")).alias("cut_off"),
                                F.xxhash64(F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))).alias("h"), F.xxhash64(F.lit(1), F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))).alias("i"))
    order = [F.col("turn").asc_nulls_first(), F.col("role"), F.col("text")]
    tables = Tables(spark, folder or scratch_path(spark, "conversations"))
    many = conversations.groupBy("conv_id").count().where(F.col("count") > longest)
    many = tables.save(many.select("conv_id", F.monotonically_increasing_id().alias("number")))  # the id may be null
    if many.isEmpty():
        return short_conversations(rows.repartition("conv").sortWithinPartitions("conv", *order)).withColumnRenamed("conv", "conv_id")
    listed = F.broadcast(many) if many.count() < 100_000 else many
    same = rows["conv"].eqNullSafe(listed["conv_id"])
    short = short_conversations(rows.join(listed, same, "left_anti").repartition("conv").sortWithinPartitions("conv", *order))
    numbered = rows.join(listed, same).withColumn("conv", F.col("number")).drop("conv_id", "number")
    found = long_conversations(numbered, order, longest, tables).join(listed, F.col("conv") == F.col("number"))
    return short.withColumnRenamed("conv", "conv_id").union(found.select("conv_id", *short.columns[1:]))


COUNTS = ("blank", "duplicate", "truncated", "illegal", "cost")


def join_parts(parts: DataFrame) -> DataFrame:
    """One row for each conversation from its parts; their texts pass by in order and aren't gathered."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name, totals, audits, digest, empty = None, None, [], None, True
        for batch in batches:
            for row in range(batch.num_rows):
                own = {column: batch.column(column)[row].as_py() for column in batch.schema.names}
                key = (own["conv_id"],)
                if key != name:
                    if name:
                        yield result(name, totals, audits, digest)
                    name, totals, audits, digest, empty = key, [0] * len(COUNTS), [], sha256(), True
                totals = [total + own[column] for total, column in zip(totals, COUNTS, strict=True)]
                audits.append(own["audit"])
                if own["text"] is not None:
                    digest.update(("" if empty else "\n").encode() + own["text"].encode())
                    empty = False
        if name:
            yield result(name, totals, audits, digest)

    def result(name: tuple, totals: list[int], audits: list[str], digest) -> pa.RecordBatch:
        return pa.RecordBatch.from_pylist([dict(zip(COUNTS, totals, strict=True)) | {"conv_id": name[0], "audit": "".join(audits), "repaired_sha256": digest.hexdigest()}], schema)

    kind = parts.schema["conv_id"].dataType
    schema = pa.schema([("conv_id", to_arrow_type(kind)), *((name, pa.int64()) for name in COUNTS), ("audit", pa.string()), ("repaired_sha256", pa.string())])
    return parts.repartition("conv_id").sortWithinPartitions("conv_id", "part").mapInArrow(
        run, f"conv_id {kind.simpleString()}, {', '.join(f'{name} long' for name in COUNTS)}, audit string, repaired_sha256 string")


def repair_report(conversations: DataFrame, ids: DataFrame | None = None, longest: int = 4096, folder: str | None = None) -> DataFrame:
    """One row for each conversation: ``gaps``, faults, ``cost``, ``audit`` and ``repaired_sha256``.

    ``gaps`` counts the whole numbers between its first and last turn that no message
    has; null turns don't count.  The digest is that of the repaired messages, written
    as ``role:text`` and joined by newlines.  With ``ids``, a column ``conv_id``, each of
    those conversations has a row, also without messages.  For all else see
    :func:`repair_conversations`.
    """
    tables = Tables(conversations.sparkSession, folder or scratch_path(conversations.sparkSession, "conversation-report"))
    text = F.when(F.size("messages") > 0, F.array_join(F.transform("messages", lambda m: F.concat(m["role"], F.lit(":"), m["text"])), "\n"))
    found = repair_conversations(conversations, longest, f"{tables.folder}/repair")
    whole = F.col("part").isNull()
    found = tables.save(found.select("conv_id", "part", *COUNTS, "audit", F.when(whole, F.sha2(F.coalesce(text, F.lit("")), 256)).alias("repaired_sha256"), F.when(~whole, text).alias("text")))
    found = found.where(whole).drop("part", "text").union(join_parts(found.where(~whole).drop("repaired_sha256")))
    turns = conversations.groupBy("conv_id").agg((F.max("turn") - F.min("turn") + 1 - F.countDistinct("turn")).alias("gaps"))
    wanted = (ids if ids is not None else conversations).select(F.col("conv_id").alias("wanted")).distinct()
    found = wanted.join(found, F.col("wanted").eqNullSafe(F.col("conv_id")), "left").drop("conv_id")
    found = found.join(turns, F.col("wanted").eqNullSafe(F.col("conv_id")), "left")
    return found.select(F.col("wanted").alias("conv_id"), *(F.coalesce(name, F.lit(0)).cast("long").alias(name) for name in ("gaps", *COUNTS)), F.coalesce("audit", F.lit("")).alias("audit"),
                        F.coalesce("repaired_sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256"))
