"""Find benchmark items in texts, also with other numbers, names or units.

Words that a question can exchange become typed placeholders. Windows of the
resulting template are hashed and joined with the benchmark's windows; windows
with placeholders are also joined on their own words, which finds plain copies
of items made mostly of numbers or names. A hit
counts when its windows lie on one diagonal or, where words were inserted or
deleted, on diagonals close to each other, cover enough of the item, and the
exchanged words map one to one, as they do when a question is only given new
values. Everything is a DataFrame expression; no Python runs on the rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

WINDOW = 5  # words
LEAST_LITERAL = 3  # words of a window that must not be placeholders
LEAST_COVERED = 0.6  # share of an item's words inside matching windows
MOST_SHIFT = 100  # words by which insertions and deletions may move parts of an item
BROADCAST_WINDOWS = 2_000_000  # benchmark windows that may travel to every task: below 100 MB

UNITS = ("mm cm m km in inch inches ft feet yard yards mile miles g kg mg lb lbs pound pounds ounce ounces ton tons "
         "l ml litre litres liter liters gallon gallons s sec second seconds min minute minutes h hour hours day days "
         "week weeks month months year years percent dollar dollars euro euros cent cents").split()
NUMBER = r"^[^\p{L}\p{N}]*[0-9][0-9.,:/%]*[^\p{L}\p{N}]*$"
NAME = r"^[^\p{L}\p{N}]*\p{Lu}\p{Ll}+[^\p{L}\p{N}]*$"
MARKS = r""".,;:!?"'()[]{}<>|*#$%&/\-_=+~`«»„“”‚‘’…–—¿¡"""
SENTENCE_END = r"[.!?:|]['\")\]]*$"


def _windows(texts: DataFrame, lengths: list[int]) -> DataFrame:
    """Rows for all windows of the given lengths: the other columns of ``texts``, ``at``, ``length``, ``code`` and ``slots``.

    ``slots`` holds the window's words where they are placeholders, else null.
    A window with placeholders has a second row, whose code stands for the
    words themselves and whose slots are null.
    """
    words = F.filter(F.split("text", r"[ \t\n\r\x0B\f]+"), lambda w: w != "")

    def template(word: Column, i: Column) -> Column:
        # a word that starts with a small letter is no placeholder: most words skip the patterns
        literal = F.lower(F.btrim(word, F.lit(MARKS)))
        return F.when(word.between("a", "{"), literal).when(word.rlike(NUMBER), F.lit("<number>")) \
            .when(word.rlike(NAME) & (i > 0) & ~F.get("words", i - 1).rlike(SENTENCE_END), F.lit("<name>")) \
            .otherwise(literal)

    def unit(word: Column, i: Column) -> Column:
        return F.when(word.isin(UNITS) & (F.get("plain", i - 1) == "<number>"), F.lit("<unit>")).otherwise(word)

    others = [c for c in texts.columns if c != "text"]
    split = texts.select(*others, words.alias("words"))
    plain = split.select(*others, "words", F.transform("words", template).alias("plain"))
    numbered = F.array_contains("plain", "<number>")
    typed = plain.select(*others, "words", F.size("words").alias("n_words"), F.when(
        numbered, F.transform("plain", unit)).otherwise(F.col("plain")).alias("plain"))
    is_slot = lambda word: word.startswith("<")
    slotted = F.exists("plain", is_slot)  # most texts have no placeholder, and none of their windows is looked at

    def value(word: Column, i: Column) -> Column:
        return F.when(is_slot(word), F.lower(F.btrim(F.get("words", i), F.lit(MARKS))))

    values = F.when(slotted, F.transform("plain", value)).alias("values")
    exact = F.when(slotted, F.transform("plain", lambda w, i: F.coalesce(F.get("values", i), w))).alias("exact")
    ready = typed.select(*others, "n_words", "plain", values).select("*", exact)
    none = F.array().cast("array<struct<at:int,length:int,code:bigint,slots:array<string>>>")

    def windows(length: int) -> list[Column]:
        def row(i: Column, words: str, slots: Column) -> Column:
            return F.struct(i.alias("at"), F.lit(length).alias("length"), F.xxhash64(F.slice(words, i + 1, length)).alias("code"),
                            slots.alias("slots"))

        def has_slot(i: Column) -> Column:
            return F.exists(F.slice("values", i + 1, length), lambda v: v.isNotNull())

        def template_row(i: Column) -> Column:
            return row(i, "plain", F.when(F.col("values").isNotNull(), F.when(has_slot(i), F.slice("values", i + 1, length))))

        starts = F.sequence(F.lit(0), F.col("n_words") - length)
        fits = F.col("n_words") >= length
        plain_copies = F.transform(F.filter(starts, has_slot), lambda i: row(i, "exact", F.lit(None).cast("array<string>")))
        return [F.when(fits, F.transform(starts, template_row)).otherwise(none),
                F.when(fits & F.col("values").isNotNull(), plain_copies).otherwise(none)]

    found = F.concat(*[part for length in lengths for part in windows(length)])
    return ready.select(*others, "n_words", F.explode(found).alias("window")).select(*others, "n_words", "window.*")


def find_leaks(docs: DataFrame, benchmark: DataFrame, keep: dict[str, Column] | None = None) -> DataFrame:
    """Texts that hold a benchmark item: the kept columns, ``item_id`` and how it matches.

    One row for each text key (the kept columns) and item, with ``first_word``
    (where the match starts), ``matched_words``, ``item_words``, ``coverage``
    and ``n_slots`` (exchanged words). Texts and items that are null or have no
    word match nothing; repeated rows with one key give one result row.
    """
    keep = {"doc_id": F.col("doc_id")} if keep is None else keep
    names = list(keep)
    texts = docs.select(F.struct(*[c.alias(n) for n, c in keep.items()]).alias("key"), F.col("text").cast("string").alias("text"))
    items = benchmark.select("item_id", F.col("text").cast("string").alias("text"))
    literal = F.col("length") - F.size(F.filter("slots", lambda v: v.isNotNull()))
    enough = F.col("slots").isNull() | (literal >= F.least(F.lit(LEAST_LITERAL), F.col("n_words")))
    # an item with fewer words than a window is one window of its own length
    own_length = F.col("length") == F.least(F.lit(WINDOW), F.col("n_words"))
    wanted = _windows(items, list(range(1, WINDOW + 1))).where(own_length & enough).select(
        "item_id", "length", F.col("n_words").alias("item_words"), F.col("at").alias("item_at"), "code", F.col("slots").alias("item_slots"))
    lengths = dict(wanted.groupBy("length").count().collect())
    wanted = wanted.drop("length")
    if sum(lengths.values()) <= BROADCAST_WINDOWS:
        wanted = F.broadcast(wanted)
    hits = _windows(texts, sorted(lengths) or [WINDOW]).drop("length").join(wanted, "code").select(
        "key", "item_id", "item_words", "item_at", (F.col("at") - F.col("item_at")).alias("diagonal"),
        F.filter(F.arrays_zip(F.col("slots").alias("here"), F.col("item_slots").alias("there")),
                 lambda p: p["there"].isNotNull()).alias("pairs"))
    # all of a diagonal is bounded by the item's length
    diagonals = hits.groupBy("key", "item_id", "item_words", "diagonal").agg(
        F.sort_array(F.collect_set("item_at")).alias("starts"),
        F.sort_array(F.collect_set(F.when(F.col("pairs").isNull(), F.col("item_at")))).alias("alike"),
        F.array_distinct(F.flatten(F.collect_set("pairs"))).alias("pairs"))
    step = lambda acc, at: F.struct(
        (acc["n"] + F.least(F.lit(WINDOW), at + WINDOW - acc["end"])).alias("n"), (at + WINDOW).alias("end"))
    covered = F.aggregate("starts", F.struct(F.lit(0).alias("n"), F.lit(0).alias("end")), step, lambda acc: acc["n"])

    def one_to_one(pairs: Column) -> Column:
        return (F.size(F.array_distinct(pairs["here"])) == F.size(pairs)) & (F.size(F.array_distinct(pairs["there"])) == F.size(pairs))

    # where exchanged words do not map one to one, windows that hold the item's own words still count
    strict = one_to_one(F.col("pairs"))
    diagonals = diagonals.select("key", "item_id", "item_words", "diagonal", F.when(strict, F.col("starts")).otherwise(F.col("alike")).alias("starts"),
                                 F.when(strict, F.col("pairs")).otherwise(F.slice("pairs", 1, 0)).alias("pairs")).where(F.size("starts") > 0)

    def unite(acc: Column, other: Column) -> Column:
        # a neighbour joins when the exchanged words still map one to one
        pairs = F.array_union(acc["pairs"], other["pairs"])
        return F.when(one_to_one(pairs), F.struct(
            F.least(acc["first_word"], other["first_word"]).alias("first_word"),
            F.array_union(acc["starts"], other["starts"]).alias("starts"), pairs.alias("pairs"))).otherwise(acc)

    part = F.struct((F.col("diagonal") + F.get("starts", F.lit(0))).alias("first_word"), "starts", "pairs")
    near = Window.partitionBy("key", "item_id").orderBy("diagonal").rangeBetween(-MOST_SHIFT, MOST_SHIFT)
    # the neighbours that cover most come first
    ranked = F.sort_array(F.collect_list(F.struct(F.size("starts").alias("n"), part.alias("part"))).over(near), asc=False)
    united = diagonals.select("key", "item_id", "item_words", part.alias("part"), ranked.alias("near")) \
        .select("key", "item_id", "item_words", F.when(F.size("near") == 1, F.col("part")).otherwise(
            F.aggregate(F.col("near.part"), F.col("part"), unite)).alias("part")) \
        .select("key", "item_id", "item_words", "part.first_word", F.sort_array("part.starts").alias("starts"), "part.pairs")
    found = united.select("key", "item_id", "item_words", "first_word",
                          F.least(covered, F.col("item_words")).alias("matched_words"), F.size("pairs").alias("n_slots"))
    best = found.groupBy("key", "item_id").agg(F.max_by(
        F.struct("first_word", "matched_words", "item_words", "n_slots"),
        F.struct(F.col("matched_words") / F.col("item_words"), -F.col("first_word"))).alias("match"))
    coverage = F.col("match.matched_words") / F.col("match.item_words")
    return best.where(coverage >= LEAST_COVERED).select(
        *[F.col("key")[n].alias(n) for n in names], "item_id", "match.first_word", "match.matched_words",
        "match.item_words", coverage.alias("coverage"), "match.n_slots")


def drop_leaked(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose text holds no benchmark item, with all their columns."""
    key = F.xxhash64("doc_id", "text")
    leaked = find_leaks(docs, benchmark, {"leaked_key": key}).select("leaked_key").distinct()
    rows = docs.select(F.struct("*").alias("row"), key.alias("row_key"))
    return rows.join(leaked, F.col("row_key") == F.col("leaked_key"), "left_anti").select("row.*")
