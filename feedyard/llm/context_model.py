"""Score texts by prediction by partial matching, learnt from a corpus.

The model is a trie of byte contexts: for each context of up to five bytes, how
often each byte followed. A byte is predicted from the longest context that the
corpus has shown; when it never followed there, the model escapes to the next
shorter context and leaves out the symbols it has already ruled out. The code
length of a text is the sum over its bytes and an end mark.

Beside it, tokens are scored by add-one smoothed word frequencies. Contexts and
words above a fixed share of the corpus travel to every task (their number has
a bound); all others are looked up in the distributed count tables, so every
count takes part at any size.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass, fields

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedyard.llm.batches import blocks
from feedyard.session import shared_root

ORDER = 5  # bytes of context
END = 0xFF  # ends a text; no byte of UTF-8 text
SHORT = 3  # trie levels that travel to every task: UTF-8 has a few million strings of so many bytes
BUCKETS = 1024  # parts of the trie, by the last SHORT bytes of context
FREQUENT_GRAM_SHARE = 2.0 ** -23  # contexts with their next byte travel to every task from this share of the corpus on
FREQUENT_SHARE = 2.0 ** -20  # words from this share of the corpus on travel to every task
HELD_ENTRIES = 1_000_000  # counts that a task keeps before it passes them on
TEXT_GROUP = 10  # bits: texts whose partial scores travel in one row

LOWER = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))


def _grams(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Each byte with the five before it as one number, and the first place of each text.

    A text starts after five end marks and is followed by one.
    """
    edge = bytes([END])
    data = np.frombuffer(b"".join(edge * ORDER + t + edge for t in texts), np.uint8)
    lengths = np.array([len(t) + 1 + ORDER for t in texts])
    grams = np.zeros(len(data), np.int64)
    for back in range(ORDER + 1):
        grams[back:] |= data[:len(data) - back].astype(np.int64) << (8 * back)
    starts = np.cumsum(lengths) - lengths
    keep = np.ones(len(data), bool)
    keep[(starts[:, None] + np.arange(ORDER)).ravel()] = False
    return grams[keep], starts - ORDER * np.arange(len(texts))


def _merged(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct keys in order, each with the sum of its counts."""
    if not len(keys):
        return keys, counts
    by = np.argsort(keys)
    keys, counts = keys[by], counts[by]
    first = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])
    return keys[first], np.add.reduceat(counts, first)


def _bucket(gram):
    """The part of the trie that holds a gram, for arrays and for columns.

    Grams that share their last ``SHORT`` bytes of context lie in one part, and
    with them all that the longer levels count for these contexts.
    """
    if isinstance(gram, Column):
        mixed = F.shiftright(gram, 8).bitwiseAND(F.lit((1 << 8 * SHORT) - 1)) * F.lit(2654435761)
        return F.shiftright(mixed, 22).bitwiseAND(F.lit(BUCKETS - 1)).cast("int")
    return ((gram >> 8 & (1 << 8 * SHORT) - 1) * 2654435761 >> 22 & BUCKETS - 1).astype(np.int32)


def _packed(keys: np.ndarray, values: dict[str, np.ndarray], key: str) -> pa.RecordBatch:
    """One row for each run of equal keys, with the run's values as bytes."""
    cuts = np.flatnonzero(np.diff(keys)) + 1
    packed = [pa.array([x.tobytes() for x in np.split(v, cuts)], pa.binary()) for v in values.values()]
    return pa.RecordBatch.from_arrays([pa.array(keys[np.r_[0, cuts]]), *packed], names=[key, *values])


@dataclass
class ContextTrie:
    """Levels of the trie by context length: sorted (context, byte) keys with counts, and context totals."""

    keys: list[np.ndarray]
    counts: list[np.ndarray]
    contexts: list[np.ndarray]
    totals: list[np.ndarray]
    distinct: list[np.ndarray]
    ruled_out: list[np.ndarray]  # what the next shorter context counts for this one's symbols

    @classmethod
    def build(cls, keys: np.ndarray, counts: np.ndarray, orders: range) -> ContextTrie:
        """The levels ``orders``, which start at 0, from counted grams."""
        return cls([], [], [], [], [], []).extended(keys, counts, orders)

    def extended(self, grams: np.ndarray, n: np.ndarray, orders: range) -> ContextTrie:
        """This trie with the next levels ``orders`` from counted grams."""
        trie = ContextTrie(*[list(getattr(self, f.name)) for f in fields(self)])
        for order in orders:
            keys, counts = _merged(grams & ((1 << 8 * (order + 1)) - 1), n.astype(np.float64))
            contexts, first = np.unique(keys >> 8, return_index=True)
            total = np.add.reduceat(counts, first) if len(keys) else counts
            shorter = np.zeros(len(keys))
            if order and len(keys):
                shorter = trie.counts[-1][np.searchsorted(trie.keys[-1], keys & ((1 << 8 * order) - 1))]
            trie.keys.append(keys)
            trie.counts.append(counts)
            trie.contexts.append(contexts)
            trie.totals.append(total)
            trie.distinct.append(np.diff(np.r_[first, len(keys)]).astype(np.float64))
            trie.ruled_out.append(np.add.reduceat(shorter, first) if len(keys) else shorter)
        return trie

    def log10_probability(self, grams: np.ndarray) -> np.ndarray:
        """For each gram, the probability of its last byte after the bytes before it."""
        out = np.zeros(len(grams))
        open_ = np.arange(len(grams))
        gone, gone_count = np.zeros(len(grams)), np.zeros(len(grams))  # ruled-out symbols: their counts, how many
        for order in range(len(self.keys) - 1, -1, -1):
            contexts, keys = self.contexts[order], self.keys[order]
            if not len(keys) or not len(open_):
                continue
            key = grams[open_] & ((1 << 8 * (order + 1)) - 1)
            at = np.minimum(np.searchsorted(contexts, key >> 8), len(contexts) - 1)
            known = contexts[at] == key >> 8
            place = np.minimum(np.searchsorted(keys, key), len(keys) - 1)
            hit = known & (keys[place] == key)
            left = self.totals[order][at] - gone[open_]
            ways = self.distinct[order][at] - gone_count[open_]
            # each symbol gives half a count to the escape
            chosen = np.where(hit, self.counts[order][place] - 0.5, ways / 2)
            step = known & (ways > 0)
            out[open_[step]] += np.log10(chosen[step] / left[step])
            passed = known & ~hit
            gone[open_[passed]] = self.ruled_out[order][at[passed]]
            gone_count[open_[passed]] = self.distinct[order][at[passed]]
            open_ = open_[~hit]
        out[open_] -= np.log10(256 - gone_count[open_])
        return out


@dataclass
class ContextModel:
    """Counts of all grams of a corpus as a table, and what of them travels to every task."""

    grams: DataFrame  # gram, n
    short: ContextTrie  # the first SHORT levels
    frequent: np.ndarray  # frequent grams in order
    frequent_logs: np.ndarray  # their log10 probabilities

    def log10_probability(self, grams: np.ndarray) -> np.ndarray:
        """For each of a few grams, the probability of its last byte after the bytes before it."""
        buckets = _bucket(grams)
        out = np.zeros(len(grams))
        for bucket in np.unique(buckets):
            known = self.grams.where(_bucket(F.col("gram")) == int(bucket)).toArrow()
            trie = self.short.extended(known["gram"].to_numpy(), known["n"].to_numpy(), range(SHORT, ORDER + 1))
            out[buckets == bucket] = trie.log10_probability(grams[buckets == bucket])
        return out

    def look_up(self, asked: DataFrame) -> DataFrame:
        """(row, score): for each text in ``asked`` (bucket, ids, grams), the sum of its grams' log10 probabilities.

        ``ids`` and ``grams`` are packed 64-bit integers. Each bucket's counts
        come before what is asked of it, so a task holds one part of the trie.
        The buckets' sums are then brought together by groups of texts.
        """
        short = asked.sparkSession.sparkContext.broadcast(self.short)
        known = self.grams.select(_bucket(F.col("gram")).alias("bucket"), F.lit(False).alias("asks"), "gram", "n")
        both = known.unionByName(asked.select("bucket", F.lit(True).alias("asks"), "ids", "grams"), allowMissingColumns=True)

        def answer(batches):
            bucket, held, trie = None, [], None
            sums: list[tuple[np.ndarray, np.ndarray]] = []

            def rows():
                ids, scores = _merged(*map(np.concatenate, zip(*sums)))
                return _packed(ids >> TEXT_GROUP, {"ids": ids, "scores": scores}, "texts")

            for batch in batches:
                buckets, asks = batch.column("bucket").to_numpy(), batch.column("asks").to_numpy(zero_copy_only=False)
                cuts = np.flatnonzero((np.diff(buckets) != 0) | (np.diff(asks.astype(np.int8)) != 0)) + 1
                for start, end in zip([0, *cuts], [*cuts, len(buckets)]):
                    if start == end:
                        continue
                    if buckets[start] != bucket:
                        bucket, held, trie = buckets[start], [], None
                    part = batch.slice(start, end - start)
                    if not asks[start]:
                        held.append([part.column(c).to_numpy(zero_copy_only=False).astype(np.int64) for c in ("gram", "n")])
                        continue
                    if trie is None:
                        counted = map(np.concatenate, zip(*held)) if held else [np.zeros(0, np.int64)] * 2
                        trie = short.value.extended(*counted, range(SHORT, ORDER + 1))
                    ids, grams = (np.frombuffer(b"".join(part.column(c).to_pylist()), np.int64) for c in ("ids", "grams"))
                    found, inverse = np.unique(grams, return_inverse=True)
                    sums.append((ids, trie.log10_probability(found)[inverse]))
                    if sum(len(i) for i, _ in sums) > HELD_ENTRIES:
                        yield rows()
                        sums = []
            if sums:
                yield rows()

        def bring_together(batches):
            texts, held = None, []

            def rows():
                found = _merged(*map(np.concatenate, zip(*held)))
                return pa.RecordBatch.from_arrays([pa.array(x) for x in found], names=["row", "score"])

            for batch in batches:
                for group, ids, scores in zip(*(batch.column(c).to_pylist() for c in ("texts", "ids", "scores"))):
                    if group != texts and held:
                        yield rows()
                        held = []
                    texts = group
                    held.append((np.frombuffer(ids, np.int64), np.frombuffer(scores, np.float64)))
            if held:
                yield rows()

        answers = both.repartition("bucket").sortWithinPartitions("bucket", "asks") \
            .mapInArrow(answer, "texts bigint, ids binary, scores binary")
        return answers.repartition("texts").sortWithinPartitions("texts").mapInArrow(bring_together, "row bigint, score double")


def learn_contexts(docs: DataFrame) -> ContextModel:
    """Count every byte context of every text with its next byte."""
    def count(batches):
        held: list[tuple[np.ndarray, np.ndarray]] = []

        def merged():
            return _merged(*map(np.concatenate, zip(*held)))

        def rows(found):
            return pa.RecordBatch.from_arrays([pa.array(found[0]), pa.array(found[1])], names=["gram", "n"])

        for _, texts in blocks(batches):
            held.append(np.unique(_grams([t.translate(LOWER) for t in texts])[0], return_counts=True))
            if sum(len(k) for k, _ in held) > 4 * HELD_ENTRIES:
                held = [merged()]
                if len(held[0][0]) > HELD_ENTRIES:
                    yield rows(held.pop())
        if held:
            yield rows(merged())

    shared_root(docs.sparkSession)  # names the folder that checkpoint() writes to
    grams = docs.select(F.col("text").cast("string").alias("text")).mapInArrow(count, "gram bigint, n bigint") \
        .groupBy("gram").agg(F.sum("n").alias("n")).checkpoint()
    total = grams.agg(F.sum("n")).first()[0] or 0
    last = F.col("gram").bitwiseAND(F.lit((1 << 8 * SHORT) - 1))
    table = grams.groupBy(last.alias("key")).agg(F.sum("n").alias("n")).toArrow()
    short = ContextTrie.build(table["key"].to_numpy(), table["n"].to_numpy(), range(SHORT))
    # a gram that was seen is predicted from its whole context
    seen = F.sum("n").over(Window.partitionBy(F.shiftright("gram", 8)))
    top = grams.select("gram", "n", F.log10((F.col("n") - 0.5) / seen).alias("log")) \
        .where(F.col("n") >= total * FREQUENT_GRAM_SHARE).toArrow()  # at most 1 / FREQUENT_GRAM_SHARE grams
    by = np.argsort(top["gram"].to_numpy())
    return ContextModel(grams, short, top["gram"].to_numpy()[by], top["log"].to_numpy()[by])


def count_words(docs: DataFrame) -> DataFrame:
    """(word, n) over all texts: words between ASCII white space, A-Z in lower case."""
    def count(batches):
        held: Counter = Counter()
        for _, texts in blocks(batches):
            for t in texts:
                held.update(t.translate(LOWER).split())
            if len(held) > HELD_ENTRIES // 4:
                yield _word_rows(held)
                held = Counter()
        if held:
            yield _word_rows(held)

    return docs.select(F.col("text").cast("string").alias("text")).mapInArrow(count, "word binary, n bigint") \
        .groupBy("word").agg(F.sum("n").alias("n"))


def _word_rows(counts: Counter) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.binary()), pa.array(counts.values(), pa.int64())],
                                      names=["word", "n"])


def score_texts(docs: DataFrame, training: DataFrame, keep: dict[str, Column] | None = None) -> DataFrame:
    """Score every whole text of ``docs`` by models learnt from all of ``training``.

    Returns the kept columns and ``n_tokens`` (words and one end), ``n_known``
    (tokens seen in training), ``train_tokens``, ``base_score`` (log10
    probability by add-one smoothed token frequencies) and ``score`` (log10
    probability by the context model). A null text is empty: it has one token.
    Repeated rows each get their own result. Without training texts every byte
    is equally likely and no token is known.
    """
    keep = {"doc_id": F.col("doc_id")} if keep is None else keep
    model = learn_contexts(training)
    words = count_words(training).checkpoint()
    ends = training.count()
    n_words, distinct = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1))).first()
    tokens = n_words + ends
    space = np.log10(tokens + distinct + (ends > 0) + 1)
    least = tokens * FREQUENT_SHARE
    top = words.where(F.col("n") >= least).toArrow()  # at most 1 / FREQUENT_SHARE words
    spark = docs.sparkSession
    frequent = dict(zip(top["word"].to_pylist(), np.log10(top["n"].to_numpy() + 1.0).tolist()))
    shared = spark.sparkContext.broadcast((model.frequent, model.frequent_logs, frequent))
    names = list(keep)
    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.struct(*[c.alias(n) for n, c in keep.items()]).alias("kept"),
                       F.col("text").cast("string").alias("text"))
    kept_type = rows.schema["kept"].dataType.simpleString()

    types = {"row": pa.int64(), "kept": None, "n_tokens": pa.int64(), "known": pa.int64(), "base": pa.float64(), "score": pa.float64(),
             "rare": pa.list_(pa.binary()), "bucket": pa.int32(), "ids": pa.binary(), "grams": pa.binary()}

    def batch_of(columns):
        n = len(columns["kept"])
        return pa.RecordBatch.from_arrays([columns[c] if c in columns else pa.nulls(n, t) for c, t in types.items()], names=list(types))

    def run(batches):
        top_grams, top_logs, frequent = shared.value
        get = frequent.get
        held: list[tuple[np.ndarray, np.ndarray]] = []  # texts' rows and grams to look up
        kept = None

        def asked():
            ids, grams = map(np.concatenate, zip(*held))
            buckets = _bucket(grams)
            by = np.argsort(buckets, kind="stable")
            packed = _packed(buckets[by], {"ids": ids[by], "grams": grams[by]}, "bucket")
            return batch_of({"kept": pa.nulls(len(packed), kept), **dict(zip(packed.schema.names, packed.columns))})

        for part, texts in blocks(batches, block_bytes=1 << 20):
            texts = [t.translate(LOWER) for t in texts]
            n, known, base, rare = [], [], [], []
            for t in texts:
                found = t.split()
                logs = list(map(get, found))
                others = [w for w, x in zip(found, logs) if x is None]
                n.append(len(found) + 1)
                known.append(len(found) - len(others) + (ends > 0))
                base.append(sum(filter(None, logs)) + float(np.log10(ends + 1)))
                rare.append(others)
            grams, starts = _grams(texts)
            found, inverse = np.unique(grams, return_inverse=True)
            at = np.searchsorted(top_grams, found)
            hit = np.r_[top_grams, -1][at] == found
            logs = np.where(hit, np.r_[top_logs, 0.0][at], 0.0)
            kept = part.column("kept").type
            yield batch_of({"row": part.column("row"), "kept": part.column("kept"), "n_tokens": pa.array(n, pa.int64()),
                            "known": pa.array(known, pa.int64()), "base": pa.array(base),
                            "score": pa.array(np.add.reduceat(logs[inverse], starts)), "rare": pa.array(rare, pa.list_(pa.binary()))})
            if not hit.all():
                others = np.flatnonzero(~hit[inverse])
                ids = part.column("row").to_numpy()[np.searchsorted(starts, others, "right") - 1]
                held.append((ids, grams[others]))
                if sum(len(i) for i, _ in held) > HELD_ENTRIES:
                    yield asked()
                    held = []
        if held:
            yield asked()

    # a row is a text, or what is asked of one part of the trie for many texts
    scored = rows.mapInArrow(run, f"row bigint, kept {kept_type}, n_tokens bigint, known bigint, base double, score double, "
                                  "rare array<binary>, bucket int, ids binary, grams binary").checkpoint()
    asked_grams = scored.where(F.col("bucket").isNotNull()).select("bucket", "ids", "grams")
    # one row for each rare word; the first carries the text's own values, the rest only zeros
    head = F.coalesce(F.col("pos"), F.lit(0)) == 0
    own = [F.when(head, F.col(c)).alias(c) for c in ("kept", "n_tokens", "known", "base", "score")]
    # a text without rare words looks up a key of its own, as no word holds a space
    spread = F.coalesce(F.col("word"), F.concat(F.lit(" "), F.col("row").cast("string")).cast("binary")).alias("word")
    lookups = scored.where(F.col("bucket").isNull()).select("*", F.posexplode_outer("rare").alias("pos", "word")).select("row", spread, *own)
    rare_counts = words.where(F.col("n") < least)
    parts = lookups.join(rare_counts, "word", "left").unionByName(model.look_up(asked_grams), allowMissingColumns=True)
    total = parts.groupBy("row").agg(
        F.first("kept", ignorenulls=True).alias("kept"), F.sum("n_tokens").alias("n_tokens"),
        (F.sum("known") + F.count("n")).alias("n_known"),
        (F.sum("base") + F.sum(F.coalesce(F.log10(F.col("n") + 1.0), F.lit(0.0)))).alias("base"),
        F.sum("score").alias("score"))
    return total.select(*[F.col("kept")[c].alias(c) for c in names], "n_tokens", "n_known",
                        F.lit(tokens).cast("long").alias("train_tokens"),
                        (F.col("base") - F.col("n_tokens") * float(space)).alias("base_score"), "score")
