"""Align the tokens of two tokenizers on the same text, and count which tokens answer to each other.

Both tokenizers encode every whole text. Where both have a token that begins
with a space at the same byte, and so both have just ended one, the text is cut
into windows of token ids. Texts repeat their words, so a worker keeps the
alignment of the windows it has met, by their ids, and aligns only new ones.
"""

from __future__ import annotations

import gc
import uuid
from array import array

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedyard.llm.batches import map_texts
from feedyard.llm.rank_bpe import text_encoder
from feedyard.session import new_run_dir

KNOWN_WINDOWS = 300_000  # windows whose alignment a worker keeps before it starts anew: about 150 MB
BROADCAST_PAIRS = 2_000_000  # pairs of token ids that may travel to every task; more are joined by a shuffle
MARK = 0xFFFFFFFF  # no token id

ALIGNED = "n_a bigint, n_b bigint, n_groups bigint, groups string, links array<struct<pair:bigint,n:int>>"


class Aligner:
    """Aligns texts between byte-level BPE ranks (A) and a piece model (B)."""

    def __init__(self, ranks: dict[bytes, int], pieces: bytes):
        self.encode = text_encoder(ranks)
        self.pieces = sentencepiece.SentencePieceProcessor(model_proto=pieces)
        size = max(ranks.values(), default=-1) + 1
        self.bytes_a = [b""] * size
        for token, i in ranks.items():
            self.bytes_a[i] = token
        self.bytes_b = [self._piece_bytes(i) for i in range(self.pieces.get_piece_size())]
        self.length_a, self.length_b = (np.array([len(t) for t in side], np.int64) for side in (self.bytes_a, self.bytes_b))
        self.spaced_a, self.spaced_b = (np.array([t[:1] == b" " for t in side], bool) for side in (self.bytes_a, self.bytes_b))
        self.size_a, self.size_b = self.length_a.tolist(), self.length_b.tolist()
        self.name = [str(i) for i in range(max(len(self.size_a), len(self.size_b)))]
        self.known: dict[bytes, int] = {}
        self.groups: list[bytes] = []  # of each known window: its groups as text, its linked ids, their number
        self.links: list[bytes] = []
        self.sizes: list[int] = []

    def _piece_bytes(self, i: int) -> bytes:
        piece = self.pieces.id_to_piece(i)
        return bytes([int(piece[3:5], 16)]) if self.pieces.is_byte(i) else piece.replace("▁", " ").encode()

    def _align(self, window: bytes) -> int:
        """Align a new window: walk both sides to each byte where both end a token."""
        ids = memoryview(window).cast("I").tolist()
        middle = ids.index(MARK)
        a, b = ids[:middle], ids[middle + 1:]
        size_a, size_b, name = self.size_a, self.size_b, self.name
        groups, links, i, j = [], [], 0, 0
        while i < len(a):
            x, y = a[i], b[j]
            i, j = i + 1, j + 1
            group_a, group_b, ahead = name[x], name[y], size_a[x] - size_b[y]  # bytes by which A is further
            while ahead:
                if ahead < 0:
                    x, i = a[i], i + 1
                    ahead += size_a[x]
                    group_a += "," + name[x]
                else:
                    y, j = b[j], j + 1
                    ahead -= size_b[y]
                    group_b += "," + name[y]
            groups.append(group_a + "|" + group_b)
            links.append(x << 32 | y)
        self.groups.append(";".join(groups).encode())
        self.links.append(array("q", links).tobytes())
        self.sizes.append(len(links))
        self.known[window] = len(self.sizes) - 1
        return len(self.sizes) - 1

    def align(self, texts: list[bytes]) -> dict:
        """Columns of ``ALIGNED`` for each text."""
        if len(self.known) > KNOWN_WINDOWS:
            self.known, self.groups, self.links, self.sizes = {}, [], [], []
        n_a, n_b = np.zeros(len(texts), np.int64), np.zeros(len(texts), np.int64)
        of_a, of_b = [], []
        words = [t.decode("utf-8") for t in texts]
        for k, (t, text, b) in enumerate(zip(texts, words, self.pieces.encode(words, num_threads=1))):
            # A keeps every byte; B may change characters that its pieces cannot tell
            if t and b"".join(map(self.bytes_b.__getitem__, b)) == b" " + t:
                a = self.encode(" " + text)
                n_a[k], n_b[k] = len(a), len(b)
                of_a.append(np.frombuffer(array("I", a), "<u4"))
                of_b.append(np.frombuffer(array("I", b), "<u4"))
        a, b = (np.concatenate([np.zeros(0, "<u4"), *side]) for side in (of_a, of_b))
        start_a, start_b = (np.cumsum(n) - n for n in (self.length_a[a], self.length_b[b]))
        # every text begins with a space, so texts never share a window
        anchors = np.intersect1d(start_a[self.spaced_a[a]], start_b[self.spaced_b[b]], assume_unique=True)
        cut_a, cut_b = (np.r_[np.searchsorted(start, anchors), len(start)] for start in (start_a, start_b))
        # each window's ids of A, a mark and its ids of B follow each other, so one slice is its key
        window, known = np.arange(len(anchors)), self.known
        in_a, in_b = np.repeat(window, np.diff(cut_a)), np.repeat(window, np.diff(cut_b))
        data = np.full(len(a) + len(b) + len(window), MARK, "<u4")
        data[np.arange(len(a)) + cut_b[in_a] + in_a] = a
        data[np.arange(len(b)) + cut_a[in_b + 1] + in_b + 1] = b
        data, ends = data.tobytes(), (4 * (cut_a + cut_b + np.arange(len(cut_a)))).tolist()
        keys = [data[x:y] for x, y in zip(ends, ends[1:])]
        found = [self._align(k) if at is None else at for k, at in zip(keys, map(known.get, keys))]

        # windows of each text, then links of each text
        last = np.searchsorted(cut_a[:-1], np.cumsum(n_a)).tolist()
        groups = [b";".join(map(self.groups.__getitem__, found[x:y])) for x, y in zip([0, *last], last)]
        linked = np.concatenate([[0], np.cumsum(np.array(self.sizes, np.int64)[np.array(found, np.int64)])]).astype(np.int64)[[0, *last]]
        pairs = np.frombuffer(b"".join(map(self.links.__getitem__, found)), np.int64)
        text = np.repeat(np.arange(len(texts)), np.diff(linked))
        order = np.lexsort((pairs, text))
        pairs, text = pairs[order], text[order]
        new = np.flatnonzero(np.r_[True, (pairs[1:] != pairs[:-1]) | (text[1:] != text[:-1])]) if len(pairs) else np.zeros(0, np.int64)
        times = np.diff(np.r_[new, len(pairs)]).astype(np.int32)
        offsets = np.searchsorted(text[new], np.arange(len(texts) + 1)).astype(np.int32)
        return {"n_a": n_a, "n_b": n_b, "n_groups": np.diff(linked), "groups": pa.array(groups, pa.binary()).cast(pa.string()),
                "links": pa.ListArray.from_arrays(offsets, pa.StructArray.from_arrays([pa.array(pairs[new]), pa.array(times)], ["pair", "n"]))}


_aligners: dict[str, Aligner] = {}


def align_texts(docs: DataFrame, ranks: dict[bytes, int], pieces: bytes, keep: dict[str, Column] | None = None) -> DataFrame:
    """Token groups of every whole text that cover the same bytes in both tokenizers.

    Tokenizer A is byte-level BPE given by its ``ranks`` and encodes a space and
    the text; B is the piece model ``pieces``, which puts that space itself. Each
    row has the number of tokens and groups, the ``groups`` as text (ids of A,
    ``|``, ids of B, groups parted by ``;``), and the ``links``: pairs of tokens
    that end together (A's id times 2^32 plus B's id), with how often the text
    has them. A text that is null or empty, or that a tokenizer changes, has no
    tokens and no groups.
    """
    given, name = docs.sparkSession.sparkContext.broadcast((ranks, pieces)), uuid.uuid4().hex

    def run(texts: list[bytes]) -> dict:
        if name not in _aligners:
            _aligners.clear()
            _aligners[name] = Aligner(*given.value)
        gc.disable()  # millions of short-lived lists without cycles: searching them costs a third of the time
        try:
            return _aligners[name].align(texts)
        finally:
            gc.enable()

    return map_texts(docs, run, ALIGNED, keep)


def with_link_support(aligned: DataFrame) -> DataFrame:
    """``aligned`` without its links, with how well the whole table supports them.

    A pair's count is the number of links between its two ids in all texts.
    ``n_links`` counts a text's links, ``n_best`` those whose count is the
    highest that their B id has with any A id, ties included, and ``count_sum``
    adds up the counts of its links. The alignments are stored first, so texts
    are encoded once; their number of different pairs is bounded by the
    vocabularies, not by the texts.
    """
    spark = aligned.sparkSession
    folder = new_run_dir(spark, "token-alignment")
    aligned.write.parquet(folder)
    stored = spark.read.parquet(folder)
    pairs = stored.select(F.explode("links").alias("link")).groupBy(F.col("link.pair").alias("pair")).agg(F.sum("link.n").alias("count"))
    of_b = Window.partitionBy(F.col("pair").bitwiseAND(F.lit(0xFFFFFFFF)))
    pairs = pairs.withColumn("best", F.col("count") == F.max("count").over(of_b)).checkpoint()
    if pairs.count() <= BROADCAST_PAIRS:
        pairs = F.broadcast(pairs)
    names = [c for c in aligned.columns if c != "links"]
    linked = stored.withColumn("row", F.monotonically_increasing_id()).select("row", *names, F.explode_outer("links").alias("link")) \
        .select("row", *names, "link.pair", "link.n").join(pairs, "pair", "left")

    def total(column: Column) -> Column:
        return F.coalesce(F.sum(column), F.lit(0)).cast("long")

    return linked.groupBy("row", *names).agg(
        total(F.col("n")).alias("n_links"), total(F.when(F.col("best"), F.col("n"))).alias("n_best"),
        total(F.col("n") * F.col("count")).alias("count_sum")).drop("row")
