"""Packing documents into as few training sequences of fixed length as possible.

Which documents fit together depends on their lengths alone, and there are at
most as many lengths as a sequence has tokens. So Spark counts the pieces of
each length, the driver solves the packing for these counts (a table whose size
does not grow with the corpus), and Spark deals the pieces into the places.

The solver is bin completion: around the largest remaining piece it looks for
fillings of the rest of the sequence, and uses one as often as the counts allow.
The first plan takes the fullest sequence each time. Unless that plan meets the
lower bound, a search branches over the other fillings that no better one
replaces, and over how often each is used, and keeps the plan with the fewest
sequences.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spendlens.llm.staging import in_small_batches, staged
from spendlens.llm.tokens import word_encoder, text_slices

#: Steps of the search for one filling; the best one found so far is taken when they are used up.
SEARCH_STEPS = 3_000
#: Steps of the search for a better plan; the best plan found so far is taken when they are used up.
PLAN_STEPS = 50_000

PIECES = "part int, doc_id long, piece int, start long, length long, ids_crc32 long, place long"
PACKED = "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long"


def complete_bin(counts: Counter[int], lengths: list[int], room: int) -> list[int]:
    """Lengths out of `counts` that leave the least of `room` unused, larger ones first.

    `lengths` holds the lengths in `counts` in descending order. A filling that
    swaps one piece for smaller ones of no greater sum is dominated, so larger
    pieces are tried first and of equally good fillings the first stays.
    """
    best: list[int] = []
    left = room
    for length in lengths:  # best fit: the largest piece that still fits, again and again
        use = min(counts[length], left // length)
        best += [length] * use
        left -= length * use
    best_left, steps = left, 0
    total_below = np.cumsum([n * counts[n] for n in reversed(lengths)])[::-1].tolist()

    chosen: list[int] = []

    def extend(at: int, left: int) -> None:
        nonlocal best, best_left, steps
        if left < best_left:
            best, best_left = chosen.copy(), left
        while at < len(lengths) and best_left and steps < SEARCH_STEPS:
            length = lengths[at]
            if left - total_below[at] >= best_left:  # even all that remains wastes no less
                return
            steps += 1
            if length <= left:
                for use in range(min(counts[length], left // length), 0, -1):
                    chosen.extend([length] * use)
                    extend(at + 1, left - length * use)
                    del chosen[len(chosen) - use :]
                    if not best_left or steps >= SEARCH_STEPS:
                        return
            at += 1

    if best_left:
        extend(0, room)
    return best


def _dominated(filling: list[int], others: int, unused: int) -> bool:
    """Whether one of the `others` (a bit for each length) can take the place of smaller pieces of `filling`."""
    one = several = 0  # sums of one piece, and of more pieces
    for length in filling:
        several |= (several | one) << length
        one |= 1 << length
    reach = several
    for _ in range(unused):
        one <<= 1
        reach = reach << 1 | several
        if (one | reach) & others:
            return True
    return bool(several & others)


def fillings(counts: Counter[int], lengths: list[int], room: int) -> Iterator[list[int] | None]:
    """All fillings of `room` with `lengths` (descending) that are full and not dominated, those with larger pieces first.

    None stands for a step that gave no filling, so that the caller can stop.
    """
    present = sum(1 << n for n in lengths)
    stack: list[tuple[int, int, list[int]]] = [(0, room, [])]
    while stack:
        at, left, chosen = stack.pop()
        while at < len(lengths) and lengths[at] > left:
            at += 1
        if at == len(lengths):
            others = present - sum(1 << length for length, n in Counter(chosen).items() if n == counts[length])
            full = not others & ((2 << left) - 1)
            yield chosen if full and not _dominated(chosen, others, left) else None
            continue
        length = lengths[at]
        stack += [(at + 1, left - length * use, chosen + [length] * use) for use in range(min(counts[length], left // length) + 1)]
        yield None


def least_sequences(counts: dict[int, int], capacity: int) -> int:
    """A number of sequences that no plan can go below."""
    n = np.zeros(capacity + 1, np.int64)
    n[list(counts)] = list(counts.values())
    pieces, tokens = np.cumsum(n), np.cumsum(n * np.arange(capacity + 1))
    half, small = capacity // 2, np.arange(1, capacity // 2 + 2)  # pieces below `small` are left out
    large = pieces[-1] - pieces[half]
    alone = capacity - small  # larger pieces than this have no room for one of `small`
    beside = (pieces[alone] - pieces[half]) * capacity - (tokens[alone] - tokens[half])
    over = np.maximum(0, tokens[half] - tokens[small - 1] - beside)
    return int(max(-(-tokens[-1] // capacity), large + (-(-over // capacity)).max()))


def _fullest(left: Counter[int], capacity: int) -> tuple[int, Counter[int]]:
    """The fullest sequence found around the largest piece, and how often `left` allows it."""
    largest = max(left)
    left[largest] -= 1
    lengths = sorted((n for n in left if left[n] and n <= capacity - largest), reverse=True)
    filling = Counter([largest, *complete_bin(left, lengths, capacity - largest)])
    left[largest] += 1
    return min(left[length] // n for length, n in filling.items()), filling


def _branches(left: Counter[int], capacity: int) -> Iterator[tuple[int, Counter[int]] | None]:
    """Sequences around the largest piece, each as often as possible at first, then less often; None as in `fillings`."""
    largest = max(left)
    others = left - Counter([largest])
    lengths = sorted((n for n in others if n <= capacity - largest), reverse=True)
    found = []
    for chosen in fillings(others, lengths, capacity - largest):
        if chosen is None:
            yield None
            continue
        filling = Counter([largest, *chosen])
        found.append((min(left[length] // n for length, n in filling.items()), filling))
        yield found[-1]
    for fewer in range(1, max(times for times, _ in found)):
        yield from ((times - fewer, filling) for times, filling in found if times > fewer)


def _without(left: Counter[int], times: int, filling: Counter[int]) -> Counter[int]:
    return left - Counter({length: n * times for length, n in filling.items()})


def plan_sequences(counts: dict[int, int], capacity: int) -> list[tuple[int, Counter[int]]]:
    """(how often, lengths in it) for the sequences that hold all pieces counted by length.

    The search allows one departure from the fullest sequences, then two, and so
    on, so that early choices are reconsidered as soon as late ones.
    """
    pieces = Counter({length: n for length, n in counts.items() if n})
    if not pieces:
        return []

    def completed(left: Counter[int]) -> list[tuple[int, Counter[int]]]:
        plan, left = [], left.copy()
        while left:
            times, filling = _fullest(left, capacity)
            plan.append((times, filling))
            for length, n in filling.items():
                left[length] -= n * times
                if not left[length]:
                    del left[length]
        return plan

    best = completed(pieces)
    fewest, least, steps = sum(times for times, _ in best), least_sequences(pieces, capacity), 0
    departures, unfinished = 0, True
    while unfinished and fewest > least and steps < PLAN_STEPS:
        departures, unfinished = departures + 1, False
        path: list[tuple[int, Counter[int]]] = []
        open_nodes = [(pieces, departures, 0, None, _branches(pieces, capacity))]
        while open_nodes and fewest > least and steps < PLAN_STEPS:
            left, allowed, used, usual, branches = open_nodes[-1]
            del path[len(open_nodes) - 1 :]
            if usual is None:  # the fullest sequence comes first and is no departure
                branch = usual = _fullest(left, capacity)
                open_nodes[-1] = (left, allowed, used, usual, branches)
                rest_allowed = allowed
            else:
                branch = next(branches, ())
                steps += 1
                if branch == ():
                    open_nodes.pop()
                if not branch or branch == usual:
                    continue
                rest_allowed = allowed - 1
            times, filling = branch
            rest, now = _without(left, times, filling), used + times
            path.append(branch)
            if now + (least_sequences(rest, capacity) if rest else 0) >= fewest:
                continue
            if rest and rest_allowed:
                open_nodes.append((rest, rest_allowed, now, None, _branches(rest, capacity)))
                continue
            unfinished |= bool(rest)
            tail = completed(rest)
            steps += len(tail)
            if (total := now + sum(n for n, _ in tail)) < fewest:
                best, fewest = [*path, *tail], total
    return best


def _places(plan: list[tuple[int, Counter[int]]]) -> dict[int, np.ndarray]:
    """By length: rows of (first piece, first sequence, pieces in a sequence, offset there), in order of the pieces."""
    rows: dict[int, list[tuple[int, int, int, int]]] = {}
    used: Counter[int] = Counter()
    sequence = 0
    for times, filling in plan:
        offset = 0
        for length, n in sorted(filling.items(), reverse=True):
            rows.setdefault(length, []).append((used[length], sequence, n, offset))
            used[length] += n * times
            offset += length * n
        sequence += times
    return {length: np.array(x, dtype=np.int64) for length, x in rows.items()}


def cut_pieces(docs: DataFrame, tokenizer: str, end_id: int, capacity: int) -> DataFrame:
    """Every text's ids and `end_id`, cut into pieces of `capacity`; what is over comes first.

    `part` and `place` number the pieces of each length within a task.
    """

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, seen = word_encoder(tokenizer), TaskContext.get().partitionId(), Counter()
        end = np.uint32(end_id).tobytes()
        for batch in text_slices(batches):
            rows = []
            texts = [text or "" for text in batch.column(1).to_pylist()]
            for doc_id, ids in zip(batch.column(0).to_pylist(), encoder.ids(texts), strict=True):
                ids += end
                n = len(ids) // 4
                cuts = sorted({0, *range(n % capacity, n, capacity)})
                for piece, (start, stop) in enumerate(zip(cuts, [*cuts[1:], n], strict=True)):
                    length = stop - start
                    rows.append((part, doc_id, piece, start, length, zlib.crc32(ids[4 * start : 4 * stop]), seen[length]))
                    seen[length] += 1
            yield _batch(rows, PIECES)

    return in_small_batches(docs).select(F.col("doc_id").cast("long"), "text").mapInArrow(cut, PIECES)


def pack_documents(docs: DataFrame, tokenizer: str, end_id: int, capacity: int = 2048) -> DataFrame:
    """Places for all texts in sequences of at most `capacity` tokens.

    Returns a row for each piece: doc_id, piece (from 0), start (ids of its
    document before it), length, ids_crc32 (of its ids as little-endian uint32),
    sequence_id and offset. Only documents longer than a sequence are cut. A null
    or empty text is its end id alone; every row of a repeated doc_id is packed;
    an empty table gives no rows.
    """
    pieces = staged(cut_pieces(docs, tokenizer, end_id, capacity), "pieces")
    by_part = pieces.groupBy("part", "length").count()
    counts = {row.length: row.n for row in by_part.groupBy("length").agg(F.sum("count").alias("n")).collect()}
    places = _places(plan_sequences(counts, capacity))

    earlier = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = by_part.select("part", "length", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("before"))

    def place(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch.to_pandas()
            sequence, offset = np.zeros(len(rows), np.int64), np.zeros(len(rows), np.int64)
            nth = (rows["place"] + rows["before"]).to_numpy()
            for length, at in rows.groupby("length").indices.items():
                table = places[length]
                first, base, in_each, place = table[np.searchsorted(table[:, 0], nth[at], side="right") - 1].T
                sequence[at] = base + (nth[at] - first) // in_each
                offset[at] = place + (nth[at] - first) % in_each * length
            keep = [batch.column(batch.schema.get_field_index(name)) for name in ("doc_id", "piece", "start", "length", "ids_crc32")]
            yield pa.RecordBatch.from_arrays([*keep, pa.array(sequence), pa.array(offset)], names=[x.split()[0] for x in PACKED.split(", ")])

    return pieces.join(before, ["part", "length"]).mapInArrow(place, PACKED)


def _batch(rows: list[tuple], schema: str) -> pa.RecordBatch:
    kinds = {"int": pa.int32(), "long": pa.int64()}
    fields = [x.split() for x in schema.split(", ")]
    columns = zip(*rows, strict=True) if rows else [[] for _ in fields]
    arrays = [pa.array(values, kinds[kind]) for values, (_, kind) in zip(columns, fields, strict=True)]
    return pa.RecordBatch.from_arrays(arrays, names=[name for name, _ in fields])
