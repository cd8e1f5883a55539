"""Operators that compare texts with each other, against plain versions. All texts are made up for the tests."""

from __future__ import annotations

import random

import numpy as np

from feedyard.llm import (context_model, language_mixture, passage_dedup, personal_data, repetition, shingle_join, template_leaks,
                          training_order)

SCHEMA = "doc_id long, text string"


def test_similar_groups_equal_all_pairs(spark):
    rng, rows = random.Random(3), []
    for _ in range(25):
        base = [rng.choice("abcdefghijklmnopq") * rng.randint(1, 3) for _ in range(rng.choice([2, 5, 9, 30, 120]))]
        for _ in range(rng.randint(1, 12)):
            copy = list(base)
            for _ in range(rng.choice([0, 1, 1, 2, 4])):
                copy[rng.randrange(len(copy))] = rng.choice("xyz")
            rows.append((len(rows), " ".join(copy)))
    rows += [(len(rows), None), (len(rows) + 1, " ")]
    words = {i: (t or "").split() for i, t in rows}
    sets = {i: {tuple(w[k:k + 4]) for k in range(max(len(w) - 3, min(len(w), 1)))} for i, w in words.items()}
    group = {i: i for i in sets}
    for i in sets:
        for j in range(i):
            if sets[i] and sets[j] and 100 * len(sets[i] & sets[j]) >= 85 * len(sets[i] | sets[j]):
                a, b = sorted((group[i], group[j]))
                group = {k: a if v == b else v for k, v in group.items()}
    got = shingle_join.similar_groups(spark.createDataFrame(rows, SCHEMA), 4, 85).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in got} == {i: (len(sets[i]), group[i]) for i in sets}


def test_repeated_passages_equal_brute_force(spark):
    rng = random.Random(4)
    parts = ["".join(rng.choice("abé ") for _ in range(rng.randint(40, 300))) for _ in range(8)]
    rows = [(i, "".join(rng.choice([rng.choice(parts), rng.choice(parts)[20:150], "ab" * 90, str(i)]) for _ in range(4))) for i in range(60)]
    rows += [(60, None), (61, "")]
    seen, want = set(), {}
    for i, t in rows:
        data = (t or "").encode()
        cut = bytearray(len(data))
        for k in range(len(data) - 99):
            if data[k:k + 100] in seen:
                cut[k:k + 100] = b"\1" * 100
            seen.add(data[k:k + 100])
        want[i] = bytes(x for x, c in zip(data, cut) if not c)
    got = passage_dedup.remove_repeats(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {r["doc_id"]: bytes(r["kept"]) for r in got} == want


def test_leaks_with_exchanged_values(spark):
    items = spark.createDataFrame([(1, "Tom has 12 apples and gives 5 apples to Anna before he walks 3 km to school."), (2, None)],
                                  "item_id int, text string")
    docs = spark.createDataFrame([
        (1, "Some words. Tom has 40 apples and gives 7 apples to Maria before he walks 9 miles to school. More."),
        (2, "Some words. Tom has 40 apples and gives 40 apples to Maria before he walks 9 km to school."),
        (3, "Nothing of the kind is here at all."), (4, None), (5, "")], SCHEMA)
    assert [(r["doc_id"], r["item_id"]) for r in template_leaks.find_leaks(docs, items).collect()] == [(1, 1)]
    assert sorted(r["doc_id"] for r in template_leaks.drop_leaked(docs, items).collect()) == [2, 3, 4, 5]


def test_leaks_with_inserted_and_deleted_words(spark):
    words = [f"w{chr(97 + i // 26)}{chr(97 + i % 26)}" for i in range(38)]
    items = spark.createDataFrame([(1, " ".join(words))], "item_id int, text string")
    rows = [(i, " ".join(["before", *words[:i], "new", *words[i:], "after"])) for i in range(1, 38)]
    rows += [(100 + i, " ".join([*words[:i], *words[i + 1:]])) for i in range(38)]
    rows += [(200, " ".join([*words[:13], "new", *words[13:25], *words[26:]])), (201, " ".join(words[:20]))]
    found = {r["doc_id"] for r in template_leaks.find_leaks(spark.createDataFrame(rows, SCHEMA), items).collect()}
    assert found == {i for i, _ in rows} - {201}


def test_leaks_of_short_items_and_of_items_made_of_values(spark):
    items = spark.createDataFrame([(1, "Add 12, 15, 18, 21, 24 and 27."), (2, "Name three colours."), (3, "12 + 30")],
                                  "item_id int, text string")
    docs = spark.createDataFrame([
        (1, "First this. Add 12, 15, 18, 21, 24 and 27. Then more."), (2, "Add 13, 16, 19, 22, 25 and 28."),
        (3, "Please name three colours now, or more."), (4, "Name three colours."), (5, "It is 12 + 30 then."), (6, "12 + 31"),
        (7, "Name three")], SCHEMA)
    found = {(r["doc_id"], r["item_id"]) for r in template_leaks.find_leaks(docs, items).collect()}
    assert found == {(1, 1), (3, 2), (4, 2), (5, 3)}


def test_context_probabilities_sum_to_one(spark):
    docs = spark.createDataFrame([(1, "abracadabra"), (2, "the then"), (3, None), (4, "é")], SCHEMA)
    trie = context_model.learn_contexts(docs)
    for context in (b"cadab", b"zzzzz", b"\xff" * 5):
        grams = np.array([int.from_bytes(context + bytes([c]), "big") for c in range(256)])
        assert abs((10 ** trie.log10_probability(grams)).sum() - 1) < 1e-9


def test_scores_count_every_context_at_any_size(spark, monkeypatch):
    rng = random.Random(6)
    rows = [(i, "".join(rng.choice("abcdé ") for _ in range(rng.randint(0, 60)))) for i in range(60)]
    docs = spark.createDataFrame(rows, SCHEMA)
    training = docs.where("doc_id % 3 > 0")
    # the count tables in full, one trie for all
    data = [b"\xff" * 5 + t.encode() + b"\xff" for _, t in rows]
    grams = [np.array([int.from_bytes(t[k:k + 6], "big") for k in range(len(t) - 5)]) for t in data]
    keys, counts = np.unique(np.concatenate([g for i, g in enumerate(grams) if i % 3]), return_counts=True)
    trie = context_model.ContextTrie.build(keys, counts, range(6))
    want = {i: trie.log10_probability(g).sum() for i, g in enumerate(grams)}
    # a corpus of any size has contexts below the share that travels to every task
    for share in (context_model.FREQUENT_GRAM_SHARE, 0.003, 2.0):
        monkeypatch.setattr(context_model, "FREQUENT_GRAM_SHARE", share)
        got = {r["doc_id"]: r["score"] for r in context_model.score_texts(docs, training).collect()}
        assert got.keys() == want.keys() and all(abs(got[i] - want[i]) < 1e-9 for i in want)


def test_a_string_seen_once_counts_in_a_large_corpus(spark):
    docs = spark.createDataFrame([(1, "zyxwvu"), (2, "ab " * 3_000_000)], SCHEMA)
    got = {r["doc_id"]: r["score"] for r in context_model.score_texts(docs, docs).collect()}
    # one of two first bytes, then six bytes that each followed once; each gives half a count to the escape
    assert abs(got[1] - 8 * np.log10(0.5)) < 1e-9


def test_slots_are_a_permutation_and_shards_hold_all_tokens(spark, tmp_path):
    for size in (1, 2, 3, 100, 4097):
        assert sorted(training_order.permuted(np.arange(size), size, 5)) == list(range(size))
    ranks = {bytes([b]): b for b in range(256)}
    docs = spark.createDataFrame([(1, "hello"), (2, None), (3, ""), (4, "x" * 99)], SCHEMA).coalesce(1)
    folder = f"file://{tmp_path}"
    index = training_order.write_training_order(docs, folder, ranks, 7, length=8, shard_records=4).collect()
    read = training_order.read_sequences(folder, 0, 1000, length=8, shard_records=4)
    tokens = np.concatenate([read[r["slot"]][:r["n_tokens"]] for r in sorted(index, key=lambda r: r["sequence"])])
    assert tokens.tolist() == [*b"hello", 256, 256, *b"x" * 99, 256]


def _made_passages(seed):
    rng = random.Random(seed)
    parts = ["".join(rng.choice("abé ") for _ in range(rng.randint(40, 300))) for _ in range(8)]
    rows = [(i, "".join(rng.choice([rng.choice(parts), rng.choice(parts)[20:150], "ab" * 90, str(i)]) for _ in range(4))) for i in range(30)]
    return rows + [(30, None), (31, ""), (None, parts[0])]


def test_repeated_rows_are_one_document(spark):
    rows = _made_passages(5)
    once, twice = ({(r["doc_id"], bytes(r["kept"])) for r in passage_dedup.remove_repeats(spark.createDataFrame(r, SCHEMA)).collect()}
                   for r in (rows, rows + rows))
    assert once == twice


def test_repeat_groups_list_all_their_places(spark):
    docs = {i: (t or "").encode() for i, t in _made_passages(6) if i is not None}
    found = passage_dedup.repeat_groups(spark.createDataFrame(_made_passages(6), SCHEMA)).collect()
    own, parent, length = {}, {}, {}
    for r in found:
        own.setdefault(r["group"], set()).update([] if r["doc_id"] is None else [(r["doc_id"], r["start"])])
        parent[r["group"]], length[r["group"]] = r["parent"], r["length"]
    places = {g: set(p) for g, p in own.items()}
    for g in own:
        above = parent.get(g)
        while above is not None:
            places.setdefault(above, set()).update(own[g])
            above = parent.get(above)
    removed = {i: bytearray(len(t)) for i, t in docs.items()}
    for g, at in places.items():
        strings = {docs[i][k:k + length[g]] for i, k in at}
        assert len(strings) == 1 and len(strings.pop()) == length[g] >= 100 and len(at) > 1
        for i, k in sorted(at)[1:]:
            removed[i][k:k + length[g]] = b"\1" * length[g]
    kept = {i: bytes(x for x, gone in zip(t, removed[i]) if not gone) for i, t in docs.items()}
    cut = passage_dedup.remove_repeats(spark.createDataFrame(_made_passages(6), SCHEMA)).where("doc_id is not null").collect()
    assert {r["doc_id"]: bytes(r["kept"]) for r in cut} == kept


def test_leaks_with_long_insertions_and_values_that_coincide(spark):
    item = "Tom has 12 apples and gives 5 apples to Anna before he walks 3 km to school and buys two red pens for his sister."
    items = spark.createDataFrame([(1, item)], "item_id int, text string")
    half = len(item.split()) // 2
    inserted = " ".join([*item.split()[:half], *(f"word{k}" for k in range(50)), *item.split()[half:]])
    docs = spark.createDataFrame([(1, inserted), (2, item.replace("12", "5")), (3, "Tom has two red pens for school.")], SCHEMA)
    assert {r["doc_id"] for r in template_leaks.find_leaks(docs, items).collect()} == {1, 2}


def test_columns_with_odd_names_stay(spark):
    long = " ".join(f"w{k}" for k in range(30))
    docs = spark.createDataFrame([(1, long, 7, "x"), (2, long, None, None)], "doc_id long, text string, `a b.c` int, code string")
    for step in (repetition.drop_repetitive, personal_data.mask_personal_data, shingle_join.drop_similar):
        kept = step(docs)
        assert kept.columns == docs.columns
        assert [tuple(r) for r in kept.where("doc_id = 1").collect()] == [(1, long, 7, "x")]


def test_a_text_in_six_languages_has_six(spark):
    # made-up languages: each has letters of its own
    letters = ["abcd", "efgh", "ijkl", "mnop", "qrst", "uvwx"]
    rng = random.Random(8)
    text = lambda some, n: " ".join("".join(rng.choices(some, k=5)) for _ in range(n))
    labelled = spark.createDataFrame([(k, text(some, 3000), f"l{k}") for k, some in enumerate(letters)], SCHEMA + ", lang string")
    model = language_mixture.learn(labelled)
    mixed = spark.createDataFrame([(1, " ".join(text(some, 200) for some in letters)), (2, text(letters[3], 50))], SCHEMA)
    found = {r["doc_id"]: r for r in language_mixture.predict(mixed, model).collect()}
    assert set(found[1]["languages"]) == {f"l{k}" for k in range(6)} and abs(found[1]["score"] - 1 / 6) < 0.05
    assert set(found[2]["languages"]) == {"l3"}
