"""Exact similarity join of texts on their sets of word shingles.

Texts are compared only within size bands, because similar sets have similar
sizes. In a band every set is dealt into so many cells that two similar sets
must agree on a whole cell, as there are more cells than possible differences.
Texts that share a cell form a tile. In a tile, fixed-size bitmaps bound how
much two sets can differ, and pairs within the bound are compared exactly by
intersecting sorted arrays. Equal sets are joined first and compared once.

Large tiles are not compared all against all: every set is compared with the
one that shares most cells; the sets that this leaves in another component are
then compared with all others of their tile. So no link between components is
missed, while a group of copies costs as many comparisons as it has members.
"""

from __future__ import annotations

import math
from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedyard.llm.batches import blocks, map_texts
from feedyard.operators.components import connected_components
from feedyard.session import brief_shuffles, shared_root

LOWER = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))
BITMAP_WORDS = 64  # 64-bit words of a bitmap
BROADCAST_ROWS = 1_000_000  # documents to look up that may travel to every task; more are joined by a shuffle
OUTLINE_WORDS = 8  # words of the smaller bitmap that is compared inside tiles
BAND = 1.18  # sizes of a band lie within this factor


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingle_sets(texts: list[bytes], width: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle codes of all texts, sorted within each text, and their number for each text."""
    words = [t.translate(LOWER).split() for t in texts]
    counts = np.array([len(w) for w in words], np.int64)
    n = int(counts.sum())
    codes = np.fromiter((xxhash.xxh3_64_intdigest(w) for ws in words for w in ws), np.uint64, n)
    text = np.repeat(np.arange(len(texts)), counts)
    ends = np.repeat(np.cumsum(counts), counts)
    starts = ends - np.repeat(counts, counts)
    at = np.arange(n)
    shingle = np.zeros(n, np.uint64)
    for k in range(width):  # a text with fewer words is one shorter shingle
        there = at + k < ends
        shingle = np.where(there, _mixed(shingle * np.uint64(31) + codes[np.minimum(at + k, max(n - 1, 0))] + np.uint64(k + 1)), shingle)
    whole = (at + width <= ends) | (at == starts)
    shingle, text = shingle[whole], text[whole]
    order = np.lexsort((shingle, text))
    shingle, text = shingle[order], text[order]
    new = np.r_[True, (shingle[1:] != shingle[:-1]) | (text[1:] != text[:-1])] if len(text) else np.zeros(0, bool)
    return shingle[new], np.bincount(text[new], minlength=len(texts))


def most_different(small: int, percent: int) -> int:
    """Bound on the symmetric difference of two similar sets when the smaller one has up to ``small`` elements."""
    together = small + small * 100 // percent
    return together * (100 - percent) // (100 + percent)


def _spare_cells(size: int, differ: int) -> int:
    """Empty cells that hardly any set of ``size`` elements exceeds: the expected number and three deviations.

    Sets that exceed it need a tile for their empty cells, where unrelated
    texts meet. Small sets have few cells, so for them one spare cell costs least.
    """
    spare = 1
    while size >= 60:
        cells = differ + 1 + spare
        load = size / cells
        empty = cells * math.exp(-load)
        likely = math.ceil(empty + 3 * math.sqrt(empty * (1 - (1 + load) * math.exp(-load))))
        if likely <= spare:
            break
        spare = likely
    return spare


@lru_cache(4)
def bands(percent: int, largest: int = 1 << 28) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First size of each band, cells of its sets, and empty cells that a set may have without a tile for them."""
    first, size = [], 1
    while size <= largest:
        first.append(size)
        size = max(size + 1, int(size * BAND))
    differ = [most_different(end - 1, percent) for end in [*first[1:], size]]
    spare = [_spare_cells(s, d) for s, d in zip(first, differ)]
    return np.array(first), np.array([d + 1 + s for d, s in zip(differ, spare)]), np.array(spare)


def _codes(sets: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """One code for each set, equal for equal sets."""
    ends = np.cumsum(sizes)
    data = sets.tobytes()
    return np.array([xxhash.xxh3_64_intdigest(data[8 * (e - n):8 * e]) for e, n in zip(ends.tolist(), sizes.tolist())],
                    np.uint64).astype(np.int64)


def _lists(words: np.ndarray) -> pa.Array:
    """The rows of a matrix as a column of lists."""
    return pa.ListArray.from_arrays(np.arange(len(words) + 1, dtype=np.int32) * words.shape[1], words.ravel())


def _bitmaps(sets: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """A bit is set when an odd number of elements fall on it: sets that differ in d elements differ in at most d bits."""
    bits = np.zeros((len(sizes), 64 * BITMAP_WORDS), np.uint8)
    np.add.at(bits, (np.repeat(np.arange(len(sizes)), sizes), (sets % np.uint64(64 * BITMAP_WORDS)).astype(np.int64)), 1)
    return np.packbits(bits & 1, axis=1).view(np.int64)


def _profiles(texts: list[bytes], width: int) -> dict:
    sets, sizes = shingle_sets(texts, width)
    return {"n_shingles": sizes.astype(np.int64), "code": _codes(sets, sizes)}


def _cells(texts: list[bytes], width: int, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """(cell code, set code) of every text for each band in which it can have a partner."""
    sets, sizes = shingle_sets(texts, width)
    codes = _codes(sets, sizes)
    first, cells, spare = bands(percent)
    # partners whose smaller set lies in bands low to high
    low = np.searchsorted(first, -(-sizes * percent // 100), "right") - 1
    high = np.searchsorted(first, sizes, "right") - 1
    text = np.repeat(np.arange(len(texts)), sizes)
    out, owner = [], []
    for step in range(int((high - low).max(initial=-1)) + 1):
        band = low + step
        used = (band <= high) & (sizes > 0)
        here = used[text]
        who, element = text[here], sets[here]
        if not len(who):
            continue
        n_cells = cells[band[who]]
        cell = ((element >> np.uint64(20)) % n_cells.astype(np.uint64)).astype(np.int64)
        order = np.lexsort((cell, who))
        who, cell, element = who[order], cell[order], element[order]
        new = np.flatnonzero(np.r_[True, (who[1:] != who[:-1]) | (cell[1:] != cell[:-1])])
        content = np.add.reduceat(_mixed(element), new)
        who, cell = who[new], cell[new]
        filled = np.bincount(who, minlength=len(texts))
        # two sets can only agree on empty cells alone when both have more than the spare ones
        for t in np.flatnonzero(used & (cells[np.maximum(band, 0)] - filled > spare[np.maximum(band, 0)])):
            empty = np.setdiff1d(np.arange(cells[band[t]]), cell[who == t])
            who, cell = np.r_[who, np.full(len(empty), t)], np.r_[cell, empty]
            content = np.r_[content, np.zeros(len(empty), np.uint64)]
        place = band[who].astype(np.uint64) << np.uint64(32) | cell.astype(np.uint64)
        out.append(_mixed(content + _mixed(place + np.uint64(1))))
        owner.append(codes[who])
    if not out:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    return np.concatenate(out).astype(np.int64), np.concatenate(owner)


def _similar(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) of set codes that are similar: size and bitmap bounds first, then exact."""
    meta = lambda side: sets.select(F.col("code").alias(side), F.col("n").alias(f"n_{side}"), F.col("bitmap").alias(f"bits_{side}"))
    apart = F.aggregate(F.zip_with("bits_a", "bits_b", lambda x, y: F.bit_count(x.bitwiseXOR(y))), F.lit(0), lambda s, x: s + x)
    total = F.col("n_a") + F.col("n_b")
    # intersection = (total - difference) / 2 and union = (total + difference) / 2
    possible = 100 * (total - apart) >= percent * (total + apart)
    close = pairs.join(meta("a"), "a").join(meta("b"), "b").where(possible).select("a", "b").distinct().checkpoint()
    full = lambda side: sets.select(F.col("code").alias(side), F.col("shingles").alias(f"set_{side}"))

    def compare(batches):
        for batch in batches:
            keep = []
            for x, y in zip(batch.column("set_a"), batch.column("set_b")):
                x, y = np.frombuffer(x.as_buffer(), np.uint64), np.frombuffer(y.as_buffer(), np.uint64)
                at = np.searchsorted(y, x)
                shared = int((y[np.minimum(at, len(y) - 1)] == x).sum())
                keep.append(100 * shared >= percent * (len(x) + len(y) - shared))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return close.join(full("a"), "a").join(full("b"), "b").mapInArrow(compare, "a bigint, b bigint")


def _linked_sets(texts: DataFrame, profiles: DataFrame, width: int, percent: int) -> DataFrame:
    """(code, label) of all sets with a link; sets of one component have the same label."""

    def cells(batches):
        for _, block in blocks(batches):
            cell, code = _cells(block, width, percent)
            yield pa.RecordBatch.from_arrays([pa.array(cell), pa.array(code)], names=["cell", "code"])

    tile = Window.partitionBy("cell")
    tiles = texts.select("text").mapInArrow(cells, "cell bigint, code bigint") \
        .select("cell", "code", F.min("code").over(tile).alias("low"), F.max("code").over(tile).alias("high")) \
        .where("low <> high").select("cell", "code").distinct().checkpoint()

    # only texts in tiles of several sets are looked at again, one for each set
    wanted = tiles.select("code").distinct()
    first = profiles.join(wanted, "code", "left_semi").groupBy("code").agg(F.min("doc_id").alias("doc_id"))
    first = first.select("doc_id").checkpoint()
    if first.count() <= BROADCAST_ROWS:
        first = F.broadcast(first)
    chosen = texts.join(first, "doc_id", "left_semi").unionByName(texts.where("doc_id is null"))

    def full_sets(batches):
        for _, block in blocks(batches):
            sets, sizes = shingle_sets(block, width)
            ends = np.cumsum(sizes)
            data, maps = sets.tobytes(), _bitmaps(sets, sizes)
            outline = np.bitwise_xor.reduce(maps.reshape(len(sizes), -1, OUTLINE_WORDS), axis=1)  # folded, with the same bound
            yield pa.RecordBatch.from_arrays(
                [pa.array(_codes(sets, sizes)), pa.array(sizes.astype(np.int64)), _lists(maps), _lists(outline),
                 pa.array([data[8 * (e - n):8 * e] for e, n in zip(ends.tolist(), sizes.tolist())], pa.binary())],
                names=["code", "n", "bitmap", "outline", "shingles"])

    sets = chosen.select("text").mapInArrow(full_sets, "code bigint, n bigint, bitmap array<bigint>, outline array<bigint>, shingles binary").checkpoint()

    sizes = tiles.groupBy("cell").agg(F.count(F.lit(1)).alias("members"))
    weight = tiles.join(sizes, "cell").groupBy("code").agg(F.sum("members").alias("weight"))
    centres = tiles.join(weight, "code").groupBy("cell").agg(F.max_by("code", F.struct("weight", "code")).alias("centre"))
    placed = tiles.join(centres, "cell").checkpoint()
    spokes = placed.where("code <> centre").select(F.col("centre").alias("a"), F.col("code").alias("b")).distinct()
    links = _similar(spokes, sets, percent).checkpoint()
    labels = connected_components(links)

    def labelled(rows: DataFrame, code: str, label: str) -> DataFrame:
        found = labels.select(F.col("node").alias(code), F.col("label").alias(label))
        return rows.join(found, code, "left").withColumn(label, F.coalesce(label, code))

    members = labelled(labelled(placed, "code", "own"), "centre", "main").checkpoint()
    open_tiles = members.join(members.where("own <> main").select("cell").distinct(), "cell", "left_semi") \
        .where("code <> centre").join(sets.select("code", "n", "outline").dropDuplicates(["code"]), "code")

    def side(rows: DataFrame, name: str) -> DataFrame:
        return rows.select("cell", F.col("code").alias(name), F.col("own").alias(f"own_{name}"), F.col("n").alias(f"n_{name}"),
                           F.col("outline").alias(f"outline_{name}"))

    left, others = side(open_tiles.where("own <> main"), "a"), side(open_tiles, "b")
    apart = sum((F.bit_count(F.col("outline_a")[k].bitwiseXOR(F.col("outline_b")[k])) for k in range(OUTLINE_WORDS)), F.lit(0))
    apart = F.greatest(apart, F.abs(F.col("n_a") - F.col("n_b")))
    total = F.col("n_a") + F.col("n_b")
    possible = 100 * (total - apart) >= percent * (total + apart)
    rest = left.join(others, (left["cell"] == others["cell"]) & (F.col("own_a") != F.col("own_b")) & possible) \
        .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct().checkpoint()
    if not rest.isEmpty():
        labels = connected_components(links.unionByName(_similar(rest, sets, percent)))
    return labels.select(F.col("node").alias("code"), "label")


def similar_groups(docs: DataFrame, width: int = 5, percent: int = 80, keep: dict[str, Column] | None = None) -> DataFrame:
    """Groups of texts that are linked by similar shingle sets.

    Words are runs of characters other than ASCII white space, A-Z in lower
    case. Two texts link when their sets of ``width``-word shingles have a
    Jaccard similarity of at least ``percent`` / 100; a shorter text is one
    shingle. Returns the kept columns, ``n_shingles`` and ``component_id``, the
    smallest ``doc_id`` reachable by links. A text that is null or has no word
    is linked with nothing. Rows with a null ``doc_id`` link too, but never
    name a group unless no other row can.
    """
    shared_root(docs.sparkSession)  # names the folder that checkpoint() writes to
    keep = keep or {}
    names = list(keep)
    with brief_shuffles(docs.sparkSession):  # the cells of all texts are most of what this join ever writes
        profiles = map_texts(docs, lambda texts: _profiles(texts, width), "n_shingles bigint, code bigint",
                             {"doc_id": F.col("doc_id"), "kept": F.struct(F.lit(0).alias("_"), *[c.alias(n) for n, c in keep.items()])}
                             ).checkpoint()
        labels = _linked_sets(docs.select("doc_id", F.col("text").cast("string").alias("text")), profiles, width, percent)

    # a set without a link is its own group; texts without a word stay alone
    grouped = profiles.join(labels, "code", "left").withColumn("label", F.coalesce("label", "code"))
    smallest = grouped.where("n_shingles > 0").groupBy("label").agg(F.min("doc_id").alias("smallest"))
    return grouped.join(smallest, "label", "left").select(
        "doc_id", *[F.col("kept")[n].alias(n) for n in names], "n_shingles",
        F.when(F.col("n_shingles") > 0, F.col("smallest")).otherwise(F.col("doc_id")).alias("component_id"))


def drop_similar(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one document of each group of similar texts: the one with the smallest ``doc_id``.

    Rows that repeat a ``doc_id`` are one document and stay or go together;
    rows without a ``doc_id`` stay.
    """
    with brief_shuffles(docs.sparkSession):
        spare = similar_groups(docs, width, percent).where("doc_id <> component_id").select("doc_id").distinct().checkpoint()
    if spare.count() <= BROADCAST_ROWS:
        spare = F.broadcast(spare)
    return docs.join(spare, "doc_id", "left_anti").select(*[docs[f"`{c}`"] for c in docs.columns])
