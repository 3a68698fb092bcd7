"""Conversations repaired to the form that training expects: a system turn or none, then user and assistant by turns.

Each repair is the cheapest alignment of a conversation's turns with one of the role strings that the grammar allows.
Turns are aligned with the string of each feasible length (Wagner and Fischer's table), where only diagonals that can stay within
the best cost so far are filled in (Ukkonen's band); among equally cheap ones the edits read back from the tables decide.

A conversation may hold any share of all turns. Its turns are spread over tasks in order and aligned in short
pieces, each from every role that may come before it to every role it may end with. Joining two pieces keeps the cheapest
edits for every such way, so the result is that of one table over the whole conversation. Only the edits' letters, never the texts, meet in one task.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.llm.recent import Recent
from tarmac.llm.tables import written

DELETE, INSERT, REROLE, CUT_OFF = 2, 5, 1, 5
#: Turns per piece, as a power of two.
PIECE_BITS = 5
WHITE_SPACE = " \t\n\v\f\r"
#: Every way through a piece: the initial of the last turn before it (- for none) and of the last turn after it.
WAYS = [(a, b) for a, ends in (("-", "-sua"), ("s", "sua"), ("u", "ua"), ("a", "ua")) for b in ends]
NEVER = 1 << 40
BATCH = 10_000

_REPAIR = (
    "conv_id {}, place long, role string, number long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string"
)


def roles_from(first: str, length: int) -> str:
    """The alternating role initials that start with `first`."""
    return "s" + ("ua" * length)[: length - 1] if first == "s" else (("ua" if first == "u" else "au") * length)[:length]


def _drift(diagonal: int) -> int:
    """What it costs at least to get `diagonal` turns ahead of the given ones, or behind them."""
    return INSERT * diagonal if diagonal > 0 else -DELETE * diagonal


def _meet(turn: str, role: str) -> int:
    """Cost of letting a turn stand for a role. A turn is its role's initial and its fault: b(lank), d(uplicate), t(runcated) or a dot."""
    if turn[1] in "bd" or role == "s" != turn[0]:
        return NEVER
    return REROLE * (turn[0] != role) + CUT_OFF * (turn[1] == "t")


MEET = {(a + b, role): _meet(a + b, role) for a in "sua?" for b in "bdt." for role in "sua"}


def align(turns: list[str], roles: str, most: int) -> tuple[int, str] | None:
    """Cost and edits of the cheapest way to give `turns` these roles, or None if it costs more than `most`.

    Of equally cheap edits, the least in ASCII order: D(elete), I(nsert), K(eep), R(erole).
    """
    n, m = len(turns), len(roles)
    band = [d for d in range(-n, m + 1) if _drift(d) + _drift(m - n - d) <= most]
    if 0 not in band:
        return None
    low, high = band[0], band[-1]
    to_go = [[NEVER] * (high - low + 3) for _ in range(n + 2)]
    to_go[n][m - n - low + 1] = 0
    for i in range(n, -1, -1):
        row, later = to_go[i], to_go[i + 1]
        for d in range(min(high, m - i), max(low, -i) - 1, -1):
            j, k = i + d, d - low + 1
            if i < n:
                row[k] = later[k - 1] + DELETE
                if j < m:
                    row[k] = min(row[k], later[k] + MEET[turns[i], roles[j]])
            if j < m and roles[j] != "s":
                row[k] = min(row[k], row[k + 1] + INSERT)
    cost = to_go[0][1 - low]
    if cost > most:
        return None
    edits, i, j = [], 0, 0
    while i < n or j < m:
        k = j - i - low + 1
        left = to_go[i][k]
        if i < n and left == to_go[i + 1][k - 1] + DELETE:
            edits.append("D")
            i += 1
        elif j < m and roles[j] != "s" and left == to_go[i][k + 1] + INSERT:
            edits.append("I")
            j += 1
        else:
            edits.append("K" if turns[i][0] == roles[j] else "R")
            i, j = i + 1, j + 1
    return cost, "".join(edits)


def _cheapest(turns: list[str], first: str, last: str) -> tuple[int, str]:
    """The best alignment with the role strings from `first` to `last`, over every length that can still win."""
    n = len(turns)
    best = (DELETE * n + 3 * INSERT + CUT_OFF, "~")  # no feasible string needs more
    lengths = [x for x in range(1, n + best[0] // INSERT + 1) if roles_from(first, x)[-1] == last]
    for length in sorted(lengths, key=lambda x: _drift(x - n)):
        if _drift(length - n) > best[0]:
            break
        best = min(best, align(turns, roles_from(first, length), best[0]) or best)
    return best if best[1] != "~" else (NEVER, "")


def piece_ways(symbols: str) -> list[tuple[int, str]]:
    """Cheapest cost and edits for each of `WAYS` through a piece; `symbols` has two characters for each turn."""
    turns = [symbols[i : i + 2] for i in range(0, len(symbols), 2)]
    nothing_left = (DELETE * len(turns), "D" * len(turns))
    found = {(a, b): _cheapest(turns, a, b) for a in "sua" for b in "sua" if a == "s" or b != "s"}
    ways = []
    for before, after in WAYS:
        options = [found[first, after] for first in {"-": "su", "s": "u", "u": "a", "a": "u"}[before] if (first, after) in found]
        ways.append(min([*options, nothing_left] if before == after else options))
    return ways


def join_ways(one: list[tuple[int, str]], two: list[tuple[int, str]]) -> list[tuple[int, str]]:
    """The ways through two pieces that follow each other."""
    first, second = dict(zip(WAYS, one, strict=True)), dict(zip(WAYS, two, strict=True))
    return [
        min((min(NEVER, first[a, via][0] + second[via, b][0]), first[a, via][1] + second[via, b][1]) for via in "-sua" if (a, via) in first and (via, b) in second)
        for a, b in WAYS
    ]


def _ways(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    known = Recent(piece_ways)
    for batch in batches:
        found = [known["".join(x["symbol"] for x in turns)] for turns in batch.column(2).to_pylist()]
        costs = pa.array([[cost for cost, _ in ways] for ways in found], pa.list_(pa.int64()))
        edits = pa.array([[own for _, own in ways] for ways in found], pa.list_(pa.string()))
        yield pa.RecordBatch.from_arrays([*batch.columns, costs, edits], ["conv_id", "piece", "turns", "costs", "edits"])


def _repaired(audit: str, turns: list[dict]) -> Iterator[tuple[int | None, str | None]]:
    """For every turn of the repaired conversation: the turn it comes from (None: inserted) and its new role (None: its own)."""
    given, last = iter(turns), ""
    for edit in audit:
        turn = None if edit == "I" else next(given)
        if edit == "K":
            last = turn["symbol"][0]
            yield turn["place"], None
        elif edit != "D":
            role = "assistant" if last == "u" else "user"
            last = role[0]
            yield turn and turn["place"], role


def _conversations(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """(conv_id, turns, ways) of each conversation, from its pieces in order."""
    current, turns, pieces = None, [], []

    def whole():
        ways = pieces
        while len(ways) > 1:
            ways = [join_ways(*ways[i : i + 2]) if i + 1 < len(ways) else ways[i] for i in range(0, len(ways), 2)]
        return current, turns, ways[0]

    for batch in batches:
        for conv_id, own, costs, edits in zip(*(batch.column(i).to_pylist() for i in (0, 2, 3, 4)), strict=True):
            if pieces and conv_id != current:
                yield whole()
                turns, pieces = [], []
            current = conv_id
            turns += own
            pieces.append(list(zip(costs, edits, strict=True)))
    if pieces:
        yield whole()


def _repair(conv_type: pa.DataType):
    kinds = [conv_type, pa.int64(), pa.string(), *[pa.int64()] * 7, pa.string()]
    names = "conv_id place role number gaps blank duplicate truncated illegal cost audit".split()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = []

        def packed():
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)], names)

        for conv_id, turns, ways in _conversations(batches):
            cost, audit = min(ways[WAYS.index(("-", x))] for x in "-a")
            numbers = {x["turn"] for x in turns} - {None}
            initials, faults = ("".join(x["symbol"][i] for x in turns) for i in (0, 1))
            illegal = sum(pair not in ("su", "ua", "au") for pair in map("".join, zip(initials, initials[1:], strict=False)))
            gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
            rows.append((conv_id, None, None, None, gaps, faults.count("b"), faults.count("d"), faults.count("t"), illegal, cost, audit))
            for number, (place, role) in enumerate(_repaired(audit, turns)):
                rows.append((conv_id, place, role, number, *[None] * 7))
                if len(rows) >= BATCH:
                    yield packed()
                    rows.clear()
        if rows:
            yield packed()

    return run


def repair_conversations(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """A report on every conversation of `turns` (conv_id, turn, role, text), and the turns of the repaired ones.

    Turns are taken by `turn`, null first, then by role and text. The first fault of a turn counts: blank text, role and text
    seen earlier in the conversation, or text that does not end with `.`, `!` or `?`. Blank and duplicate turns are deleted (2);
    others are kept, given another role (1) or deleted, and empty user and assistant turns may be inserted (5). A truncated turn that stays costs 5.
    A null role or text counts as empty; a null conv_id is a conversation of its own.

    The report has conv_id, gaps (turn numbers missing between the first and the last), blank, duplicate, truncated, illegal
    (neighbours whose roles may not follow each other), cost and audit (the edits' initials in order). The repaired turns have conv_id, number, role and text.
    """
    text = F.coalesce("text", F.lit(""))
    # the driver samples the dealing keys, so they hold no whole texts
    ordered = turns.select("conv_id", F.col("turn").cast("long").alias("turn"), F.coalesce("role", F.lit("")).alias("role"), text.alias("text"))
    ordered = ordered.repartitionByRange("conv_id", "turn", "role", F.left("text", F.lit(64))).sortWithinPartitions("conv_id", "turn", "role", "text")
    ordered = written(ordered.select(F.monotonically_increasing_id().alias("place"), "*"), "turns")

    last = F.right(F.rtrim("text", F.lit(WHITE_SPACE)), F.lit(1))
    light = ordered.select("conv_id", "turn", "place", "role", F.sha2("text", 256).alias("digest"), last.alias("last"))
    same = ["conv_id", "role", "digest"]
    first = written(light.groupBy(*same).agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("times")).where("times > 1").select(*same, "first"), "repeated-turns").alias("f")
    light = light.alias("l")
    seen = light.join(first, F.col("l.conv_id").eqNullSafe(F.col("f.conv_id")) & (F.col("l.role") == F.col("f.role")) & (F.col("l.digest") == F.col("f.digest")), "left")
    initial = F.substring("l.role", 1, 1)
    fault = F.when(F.col("last") == "", "b").when(F.col("place") > F.col("first"), "d").when(~F.col("last").isin(".", "!", "?"), "t").otherwise(".")
    marked = seen.select("l.conv_id", "turn", "place", F.concat(F.when(initial.isin("s", "u", "a"), initial).otherwise("?"), fault).alias("symbol"))

    pieces = marked.groupBy("conv_id", F.shiftright("place", PIECE_BITS).alias("piece")).agg(F.array_sort(F.collect_list(F.struct("place", "turn", "symbol"))).alias("turns"))
    kind = turns.schema["conv_id"].dataType.simpleString()
    ways = pieces.mapInArrow(_ways, f"conv_id {kind}, piece long, turns array<struct<place: long, turn: long, symbol: string>>, costs array<long>, edits array<string>")
    whole = ways.repartition("conv_id").sortWithinPartitions("conv_id", "piece")
    repairs = written(whole.mapInArrow(_repair(_arrow_type(kind)), _REPAIR.format(kind)), "repairs")

    report = repairs.where("number IS NULL").select("conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit")
    stay = repairs.where("number IS NOT NULL").select("conv_id", "number", "place", F.col("role").alias("new_role"))
    own = ordered.select("place", "role", "text")
    kept = stay.where("place IS NOT NULL").join(own, "place").select("conv_id", "number", F.coalesce("new_role", "role").alias("role"), "text")
    inserted = stay.where("place IS NULL").select("conv_id", "number", F.col("new_role").alias("role"), F.lit("").alias("text"))
    return report, kept.unionByName(inserted)


def _arrow_type(kind: str) -> pa.DataType:
    return {"bigint": pa.int64(), "int": pa.int32(), "string": pa.string()}[kind]


def _hash(conv_type: pa.DataType):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, digest = None, None

        def row():
            return pa.RecordBatch.from_arrays([pa.array([current], conv_type), pa.array([digest.hexdigest()])], ["conv_id", "repaired_sha256"])

        for batch in batches:
            for conv_id, role, text in zip(*(batch.column(i).to_pylist() for i in range(3)), strict=True):
                if digest and conv_id == current:
                    digest.update(b"\n")
                else:
                    if digest:
                        yield row()
                    current, digest = conv_id, hashlib.sha256()
                digest.update(f"{role}:{text}".encode())
        if digest:
            yield row()

    return run


def conversation_digests(repaired: DataFrame) -> DataFrame:
    """(conv_id, repaired_sha256): SHA-256 of each conversation's `role:text` lines.

    A digest takes its text in order, so a conversation's turns pass through one task, one at a time and without being held there.
    """
    kind = repaired.schema["conv_id"].dataType.simpleString()
    in_order = repaired.repartition("conv_id").sortWithinPartitions("conv_id", "number").select("conv_id", "role", "text")
    return in_order.mapInArrow(_hash(_arrow_type(kind)), f"conv_id {kind}, repaired_sha256 string")


def repair_report(turns: DataFrame) -> DataFrame:
    """The report of `repair_conversations` with a digest of each repaired conversation; one without turns has that of an empty text."""
    report, repaired = repair_conversations(turns)
    digests = conversation_digests(repaired).alias("d")
    joined = report.alias("r").join(digests, F.col("r.conv_id").eqNullSafe(F.col("d.conv_id")), "left")
    return joined.select("r.*", F.coalesce("repaired_sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256"))
