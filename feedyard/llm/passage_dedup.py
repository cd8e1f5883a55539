"""Remove passages that an earlier document, or an earlier place, already has.

Every string of ``LENGTH`` bytes that also starts earlier is removed, wherever
it stands. A suffix array over all texts would show such strings as its
common-prefix intervals, but one array does not fit one machine. So the starts
of a text are cut into runs by the smallest piece hash in reach: equal strings
always fall into runs with the same key. Equal runs are merged first; where a
key has different runs, a task builds the suffix array of their texts and scans
it with a stack for the tree of common-prefix intervals at least ``LENGTH`` deep.
Those that no single byte always precedes are the repeat groups; all but the
first place of each are removed.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedyard.llm.batches import BLOCK_BYTES, blocks
from feedyard.llm.repeats import UNLIKE, repeat_groups as scan_groups, shared_bytes, sorted_suffixes
from feedyard.session import shared_root

LENGTH = 100  # bytes
PIECE = 36  # bytes of the pieces whose hashes cut a text into runs
INTERVAL_BYTES = BLOCK_BYTES // 4  # run texts of one suffix array, which takes some 200 bytes for each of theirs


def _runs(text: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Key, first and last start of each run of strings whose smallest piece hash is the same.

    The last array tells whether the run holds its smallest piece again, and so may repeat itself.
    """
    n = len(text) - length + 1
    if n <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, bool)
    hashed, size, power = text.astype(np.uint64) + np.uint64(1), 1, np.uint64(0x100000001B3)
    four = None
    with np.errstate(over="ignore"):
        while size < 32:
            hashed = hashed[:-size] * power + hashed[size:]
            size, power = size * 2, power * power
            four = hashed if size == 4 else four
        hashed = hashed[:len(text) - PIECE + 1] * np.uint64(pow(0x100000001B3, 4, 1 << 64)) + four[32:32 + len(text) - PIECE + 1]
        hashed = (hashed ^ (hashed >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
        hashed ^= hashed >> np.uint64(29)
    reach, size = length - PIECE + 1, 1  # pieces in one string
    least = hashed
    while size * 2 <= reach:
        least = np.minimum(least[:-size], least[size:])
        size *= 2
    least = np.minimum(least[:n], least[reach - size:reach - size + n])
    first = np.flatnonzero(np.r_[True, least[1:] != least[:-1]])
    # a piece is the smallest of some string when the largest minimum around it is its own hash
    around, size = np.concatenate([np.zeros(reach - 1, np.uint64), least, np.zeros(reach - 1, np.uint64)]), 1
    while size * 2 <= reach:
        around = np.maximum(around[:-size], around[size:])
        size *= 2
    around = np.maximum(around[:len(hashed)], around[reach - size:reach - size + len(hashed)])
    smallest = np.flatnonzero(around == hashed)
    twice = (hashed[smallest[1:]] == hashed[smallest[:-1]]) & (np.diff(smallest) <= reach)
    again = np.zeros(len(first), bool)
    # the string that ends with the second of two equal pieces lies in their run
    again[np.searchsorted(first, np.maximum(smallest[1:][twice] - reach + 1, 0), "right") - 1] = True
    again[np.searchsorted(first, np.minimum(smallest[:-1][twice], n - 1), "right") - 1] = True
    return least[first], first, np.r_[first[1:], n] - 1, again


def _repeats(texts: list[bytes], groups: np.ndarray, places: np.ndarray, length: int, listed: bool) -> tuple[list[tuple], np.ndarray, np.ndarray, np.ndarray]:
    """Repeat groups of run texts that share a key, and the spans that an earlier place shows.

    ``groups`` number the keys, ``places`` order the runs by document and
    start. Runs of one key never overlap in a document, so the order of runs is
    the order of the strings in them; within a run the earlier start wins.
    Returns the groups as (length, parent, a text that has it, text and start of each own place),
    then text, start and end of each span.
    """
    sizes = np.array([len(t) for t in texts], np.int64)
    ends = np.cumsum(sizes)
    data = np.frombuffer(b"".join(texts) + bytes(8), np.uint8)
    n = int(ends[-1])
    text = np.repeat(np.arange(len(texts)), sizes)
    end, start = ends[text], (ends - sizes)[text]
    at = np.arange(n)
    packed = np.zeros(n, np.uint64)  # eight bytes at once as one symbol, zeros after the end of a run
    for k in range(8):
        packed = (packed << np.uint64(8)) | np.where(at + k < end, data[k:n + k], 0).astype(np.uint64)
    suffixes, levels = sorted_suffixes(packed, groups[text], end, width=8, most=int(sizes.max()))
    shared = shared_bytes(suffixes, levels, end, data, width=8)
    left = np.where(at > start, data[at - 1].astype(np.int64), UNLIKE)[suffixes]
    order = np.empty(n, np.int64)
    order[np.lexsort((at, places[text]))] = at
    place = order[suffixes]

    # stretches of suffixes that share at least ``length`` bytes with a neighbour
    deep = shared >= length
    opens = np.flatnonzero(~deep[:-1] & deep[1:]) if n else np.zeros(0, np.int64)
    closes = np.flatnonzero(deep & ~np.r_[deep[1:], False]) + 1
    earlier = np.zeros(n, np.int64)
    # most stretches are two suffixes, which need no scan
    two = closes - opens == 2
    a = opens[two]
    alone = (left[a] != left[a + 1]) | (left[a] == UNLIKE)
    a = a[alone]
    earlier[np.where(place[a] > place[a + 1], a, a + 1)] = shared[a + 1]
    found = [(depth, None, k, [k, k + 1]) for k, depth in zip(a.tolist(), shared[a + 1].tolist())] if listed else []
    for x, y in zip(opens[~two].tolist(), closes[~two].tolist()):
        tree, again = scan_groups([0, *shared[x + 1:y].tolist()], left[x:y].tolist(), place[x:y].tolist())
        earlier[x:y] = again
        base = len(found)
        found += [] if not listed else [(depth, None if parent is None else base + parent, x, [x + k for k in own]) for depth, parent, own in tree]
    found = found if listed else []
    of_suffix, offset = text[suffixes].tolist(), (suffixes - start[suffixes]).tolist()
    tree = [(depth, parent, of_suffix[some], [(of_suffix[k], offset[k]) for k in own]) for depth, parent, some, own in found]

    by_suffix = np.zeros(n, np.int64)
    by_suffix[suffixes] = earlier
    begin = np.flatnonzero(by_suffix)
    until = np.maximum.accumulate(begin + by_suffix[begin])
    first = np.flatnonzero(np.r_[True, (begin[1:] > until[:-1]) | (text[begin[1:]] != text[begin[:-1]])]) if len(begin) else begin
    last = np.r_[first[1:], len(begin)][:len(first)] - 1
    of = text[begin[first]]
    return tree, of, begin[first] - start[begin[first]], until[last] - start[begin[first]]


def _repeated_runs(texts: DataFrame, length: int) -> DataFrame:
    """Runs whose key occurs again: (key, code, doc_id, start, end), the first of equal runs with ``copy`` false.

    ``several`` tells that the key has different runs, or one that repeats itself.
    """
    shared_root(texts.sparkSession)  # names the folder that checkpoint() writes to

    def runs(batches):
        for part, block in blocks(batches):
            keys, codes, ids, starts, ends, repeats = [], [], [], [], [], []
            for doc_id, t in zip(part.column("doc_id").to_pylist(), block):
                key, first, last, again = _runs(np.frombuffer(t, np.uint8), length)
                stop = last + length
                keys.append(key)
                starts.append(first)
                ends.append(stop)
                repeats.append(again)
                codes += [xxhash.xxh3_64_intdigest(t[a:b]) for a, b in zip(first.tolist(), stop.tolist())]
                ids.append(np.full(len(key), doc_id))
            # start, size and the mark of a run that repeats itself share one number
            place = np.concatenate(starts) << 32 | (np.concatenate(ends) - np.concatenate(starts)) << 1 | np.concatenate(repeats)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate(keys).astype(np.int64)), pa.array(np.array(codes, np.uint64).astype(np.int64)),
                 pa.array(np.concatenate(ids).astype(np.int64)), pa.array(place)], names=["key", "code", "doc_id", "place"])

    of_key = Window.partitionBy("key")
    equal = of_key.orderBy("code", "doc_id", "place")
    again = F.max(F.col("place").bitwiseAND(F.lit(1))).over(of_key) > 0
    before = F.lag(F.struct("code", "doc_id", "place")).over(equal)
    found = texts.mapInArrow(runs, "key bigint, code bigint, doc_id bigint, place bigint") \
        .select("*", F.count(F.lit(1)).over(of_key).alias("n"), again.alias("again"),
                (F.min("code").over(of_key) != F.max("code").over(of_key)).alias("differ"), before.alias("before")) \
        .where("n > 1 or again") \
        .where(~F.struct("code", "doc_id", "place").eqNullSafe(F.col("before")))  # a repeated row shows the same place again
    start = F.shiftright("place", 32).cast("int")
    size = F.shiftright(F.col("place").bitwiseAND(F.lit(0xFFFFFFFF)), 1).cast("int")
    return found.select("key", "code", "doc_id", start.alias("start"), (start + size).alias("end"), (F.col("differ") | F.col("again")).alias("several"),
                        F.coalesce(F.col("before.code") == F.col("code"), F.lit(False)).alias("copy")).checkpoint()


GROUPS = "key bigint, group int, parent int, length int, code bigint, offset int"
SPANS = "doc_id bigint, start int, end int"


def _solve_keys(texts: DataFrame, found: DataFrame, length: int, groups: bool) -> DataFrame:
    """Suffix arrays of the keys with different runs: their repeat groups (``GROUPS``) or the repeated ``SPANS``."""
    # the bytes of runs are read from the texts again
    wanted = found.where("several and not copy").groupBy("doc_id").agg(F.collect_list(F.struct("key", "code", "start", "end")).alias("runs"))
    cut = texts.join(wanted, "doc_id") \
        .withColumn("data", F.col("text").cast("binary")).select("doc_id", "data", F.explode("runs").alias("run")) \
        .select("run.key", "run.code", "doc_id", "run.start", F.substring("data", F.col("run.start") + 1, F.col("run.end") - F.col("run.start")).alias("data"))

    def solved(rows: pa.Table) -> pa.RecordBatch:
        key, ids, start = (rows[c].to_numpy() for c in ("key", "doc_id", "start"))
        # rows come ordered by key, document and start; a repeated row of the table gives the same place again
        new = np.flatnonzero(np.r_[True, (key[1:] != key[:-1]) | (ids[1:] != ids[:-1]) | (start[1:] != start[:-1])])
        rows, key, ids, start = rows.take(new), key[new], ids[new], start[new]
        number = np.cumsum(np.r_[0, key[1:] != key[:-1]])
        tree, text, begin, end = _repeats(rows["data"].to_pylist(), number, np.arange(len(key)), length, groups)
        if not groups:
            return pa.RecordBatch.from_arrays([pa.array(ids[text]), pa.array((start[text] + begin).astype(np.int32)),
                                               pa.array((start[text] + end).astype(np.int32))], names=["doc_id", "start", "end"])
        code = rows["code"].to_numpy()
        own = [(key[some], k, parent, size, None if t is None else code[t], at)
               for k, (size, parent, some, places) in enumerate(tree) for t, at in places or [(None, None)]]
        kinds = [pa.int64(), pa.int32(), pa.int32(), pa.int32(), pa.int64(), pa.int32()]
        columns = zip(*own) if own else [()] * len(kinds)
        return pa.RecordBatch.from_arrays([pa.array(c, kind) for c, kind in zip(columns, kinds)],
                                          names=["key", "group", "parent", "length", "code", "offset"])

    def intervals(batches):
        held, size = [], 0
        for batch in batches:
            if not batch.num_rows:
                continue
            held.append(batch)
            size += batch.nbytes
            if size > INTERVAL_BYTES:
                rows = pa.Table.from_batches(held)
                key = rows["key"].to_numpy()
                whole = int(np.searchsorted(key, key[-1]))  # the last key may go on in the next batch
                if whole:
                    yield solved(rows.slice(0, whole))
                    held = rows.slice(whole).to_batches()
                    size = sum(b.nbytes for b in held)
        if held:
            yield solved(pa.Table.from_batches(held))

    return cut.repartition("key").sortWithinPartitions("key", "doc_id", "start").mapInArrow(intervals, GROUPS if groups else SPANS)


def _texts(docs: DataFrame) -> DataFrame:
    # a column that needs no cast stays as it is, so that Spark finds the joins' shuffles of it equal
    kinds, given = {"doc_id": "bigint", "text": "string"}, dict(docs.select("doc_id", "text").dtypes)
    return docs.select(*[F.col(c) if given[c] == kind else F.col(c).cast(kind).alias(c) for c, kind in kinds.items()])


def repeat_groups(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """Groups of equal strings of at least ``length`` bytes, with all their places.

    Returns one row for each place: ``group``, ``parent``, ``length`` in bytes,
    ``doc_id`` and ``start``. Groups form trees: a shorter string has, besides its own
    rows, the places of all groups below it; without any of its own, it has one row
    without a place. A string that always follows the same byte is part of a
    longer one and no group. A passage much longer than ``length`` comes as several groups that
    overlap, one for each stretch between landmarks of the text.
    """
    texts = _texts(docs).where("doc_id is not null and text is not null")
    found = _repeated_runs(texts, length)
    name = lambda column: F.concat_ws("-", F.hex("key"), column)
    trees = _solve_keys(texts, found, length, True).join(found.select("key", "code", "doc_id", "start"), ["key", "code"], "left") \
        .select(name(F.col("group")).alias("group"), F.when(F.col("parent").isNotNull(), name(F.col("parent"))).alias("parent"), "length", "doc_id",
                (F.col("start") + F.col("offset")).alias("start"))
    alike = found.where("copy").select("key", "code").distinct()
    whole = found.join(alike, ["key", "code"]).select(name(F.hex("code")).alias("group"), F.lit(None).cast("string").alias("parent"),
                                                       (F.col("end") - F.col("start")).alias("length"), "doc_id", "start")
    return trees.unionByName(whole)


def remove_repeats(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """Every text without the strings of ``length`` bytes that start earlier too.

    Earlier means in a document with a smaller ``doc_id``, or before it in the
    same one. Returns ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans``
    (maximal removed runs), ``spans`` and the ``kept`` bytes, which may end
    inside a character. A null text is empty. A row without ``doc_id`` stays
    whole and removes nothing elsewhere; rows that repeat a ``doc_id`` are the
    same document.
    """
    texts = _texts(docs)
    known = texts.where("doc_id is not null and text is not null")
    found = _repeated_runs(known, length)
    known = known.repartition("doc_id")  # both joins with the texts use this shuffle
    spans = found.where("copy").select("doc_id", "start", "end").unionByName(_solve_keys(known, found, length, False)) \
        .groupBy("doc_id").agg(F.sort_array(F.collect_list(F.struct("start", "end"))).alias("found"))
    rows = known.join(spans, "doc_id", "left") \
        .unionByName(texts.where("doc_id is null or text is null"), allowMissingColumns=True)

    def cut(batches):
        for part, block in blocks(batches):
            removed, kept, united = [], [], []
            for t, found in zip(block, part.column("found").to_pylist()):
                runs: list[list[int]] = []
                for s in found or ():
                    if runs and s["start"] <= runs[-1][1]:
                        runs[-1][1] = max(runs[-1][1], s["end"])
                    else:
                        runs.append([s["start"], s["end"]])
                edges = [0, *(x for r in runs for x in r), len(t)]
                kept.append(b"".join(t[a:b] for a, b in zip(edges[::2], edges[1::2])))
                removed.append(sum(b - a for a, b in runs))
                united.append([{"start": a, "end": b} for a, b in runs])
            kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array([len(t) for t in block], pa.int64()), pa.array(removed, pa.int64()),
                 pa.array([len(u) for u in united], pa.int64()), pa.array(united, kind), pa.array(kept, pa.binary())],
                names=["doc_id", "n_bytes", "n_removed", "n_spans", "spans", "kept"])

    return rows.mapInArrow(cut, "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, "
                                "spans array<struct<start:int,end:int>>, kept binary")
