"""The text operators on small rows, against brute force, round trips and held-out rows.

All texts, secrets and labels here are made up for the tests.
"""

from __future__ import annotations

import os
import random
import re
from itertools import combinations

import numpy as np
import pytest

from salescast.llm import decontamination, duplicates, fingerprints, language, packing, passages, secrets, sharding, toxicity
from salescast.llm.components import components
from salescast.llm.tokens import Encoder

DOCS = "doc_id long, text string"
TOKENIZER = os.path.join(os.environ.get("TOKENIZER_DIR", ""), packing.TOKENIZER)
ODD = [(None, "no id"), (900, None), (901, ""), (902, " \n\t "), (903, "word"), (904, "twice"), (904, "twice"), (905, "é日本 " * 40)]


def prose(seed: int, words: int = 120) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choice("abcdefghij") for _ in range(rng.randint(2, 6))) for _ in range(words)]


def corpus() -> list[tuple[int | None, str | None]]:
    """Texts, copies, and near-copies with one to thirty words changed."""
    rows, rng = [], random.Random(3)
    for group in range(4):
        base = prose(group)
        for copy in range(8):
            words = list(base)
            for place in rng.sample(range(len(words)), [0, 0, 1, 3, 6, 10, 16, 30][copy]):
                words[place] = f"new{rng.randint(0, 9999)}"
            rows.append((group * 100 + copy, " ".join(words)))
    return rows + ODD


def test_components_of_a_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 120)]
    found = {r["node"]: r["root"] for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert all(found[i] == 0 for i in range(1, 41)) and all(found[i] == 100 for i in range(101, 120))


@pytest.mark.parametrize("length", [2, 5])
def test_near_duplicates_equal_brute_force(spark, length):
    rows = corpus()
    sets = []
    for _, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        sets.append({tuple(words[i : i + length]) for i in range(max(len(words) - length + 1, min(len(words), 1)))})
    group = list(range(len(rows)))
    for a, b in combinations(range(len(rows)), 2):
        if sets[a] and sets[b] and None not in (rows[a][0], rows[b][0]) and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
            group = [group[a] if g == group[b] else g for g in group]
    want = sorted((str(i), len(s), str(min((rows[j][0] for j in range(len(rows)) if group[j] == g and rows[j][0] is not None), default=None))) for (i, _), s, g in zip(rows, sets, group))
    found = duplicates.near_duplicates(spark.createDataFrame(rows, DOCS), length).collect()
    assert sorted((str(r["doc_id"]), r["n_shingles"], str(r["component_id"])) for r in found) == want


def test_near_duplicates_of_nothing(spark):
    assert duplicates.near_duplicates(spark.createDataFrame([], DOCS)).collect() == []


def test_repeated_passages_equal_brute_force(spark):
    shared, other = " ".join(prose(50, 200)), " ".join(prose(51, 150))
    rows = [(1, "start " + shared + " end"), (2, "x" + shared[37:700] + "y"), (3, shared[100:530] + other), (4, other), (5, other), (6, "ab" * 700), (7, shared[:399]), *ODD]
    raw = [(t or "").encode() for _, t in rows]
    seen: dict[bytes, int] = {}
    for text in raw:
        for i in range(len(text) - 399):
            seen[text[i : i + 400]] = seen.get(text[i : i + 400], 0) + 1
    want = []
    for (doc_id, _), text in zip(rows, raw):
        stays = np.ones(len(text), bool)
        for i in range(len(text) - 399):
            if seen[text[i : i + 400]] > 1:
                stays[i : i + 400] = False
        want.append((str(doc_id), bytes(np.frombuffer(text, np.uint8)[stays])))
    found = passages.without_repeats(spark.createDataFrame(rows, DOCS)).collect()
    assert sorted((str(r["doc_id"]), bytes(r["kept"])) for r in found) == sorted(want)


def test_fingerprints_tell_near_from_far(spark):
    base = prose(9, 400)
    rows = [(1, " ".join(base), " ".join(base[:300] + prose(10, 100))), (2, " ".join(base), " ".join(prose(11, 400))), (3, None, "")]
    marked = fingerprints.fingerprint(spark.createDataFrame(rows, "doc_id long, text string, other string"), {"text": "a", "other": "b"})
    found = {r["doc_id"]: r for r in fingerprints.compare(marked, {"near": ("a", "b")}).collect()}
    assert found[1]["a"] == found[2]["a"] and abs(found[1]["near"] - 0.6) < 0.15
    assert found[2]["near"] < 0.05 and found[3]["near"] == 1


def test_fingerprint_links(spark):
    links = fingerprints.near_copies(spark.createDataFrame(corpus()[:5], DOCS)).collect()
    assert links and all(r["jaccard"] >= 0.8 for r in links)


def test_language_of_held_out_texts(spark):
    parts = {"aa": ["the", "and", "ing", "tion", "wh"], "bb": ["der", "sch", "ung", "keit", "ein"]}
    rng = random.Random(1)
    rows = [(i, " ".join("".join(rng.choices(parts[lang], k=2)) for _ in range(20)), lang) for i in range(60) for lang in parts]
    docs = spark.createDataFrame(rows, DOCS + ", lang string")
    model = language.train(docs.where("doc_id < 40"))
    found = language.identify(docs.where("doc_id >= 40"), model, ["lang"]).collect()
    assert all(r["lang"] == r["lang_pred"] and 0.5 < r["score"] <= 1 for r in found)
    odd = language.identify(spark.createDataFrame([(1, None), (2, "12 !"), (3, "")], DOCS), model, ["doc_id"]).collect()
    assert {(r["lang_pred"], r["score"]) for r in odd} == {("und", 0.0)}


def test_languages_that_share_a_script(spark):
    """Letters beyond ASCII count as letters, in either case, and a text's neighbours in its batch don't matter."""
    parts = {"aa": ["при", "ова", "ниј", "ста"], "bb": ["път", "ова", "ата", "съм"], "cc": ["今日", "日本", "は本", "です"], "dd": ["今天", "日本", "是本", "中国"]}
    rng = random.Random(2)
    rows = [(i, "  ".join("".join(rng.choices(parts[lang], k=2)) for _ in range(15)), lang) for i in range(60) for lang in parts]
    docs = spark.createDataFrame(rows, DOCS + ", lang string")
    model = language.train(docs.where("doc_id < 40"))
    new = [(i, text.upper() if i % 2 else text, lang) for i, text, lang in rows if i >= 40]
    found = language.identify(spark.createDataFrame(new, DOCS + ", lang string"), model, ["doc_id", "lang"]).collect()
    assert len(found) == 80 and all(r["lang"] == r["lang_pred"] for r in found)
    alone = language.identify(spark.createDataFrame(new[:1], DOCS + ", lang string"), model, ["doc_id", "lang"]).collect()
    assert alone == [r for r in found if (r["doc_id"], r["lang"]) == (new[0][0], new[0][2])]


def test_toxic_words_in_disguise(spark):
    texts = [(i, " ".join(prose(1000 + i, 30) + (["grumblox"] if i % 3 == 0 else []))) for i in range(240)]
    lexicon = toxicity.learn(spark.createDataFrame(texts, DOCS), spark.createDataFrame([(i, int(i % 3 == 0)) for i, _ in texts], "doc_id long, toxic int"))
    new = [(1, "you GRUMBL0X here"), (2, "yоu grumblоx"), (3, " ".join(prose(5))), (4, None), (5, "")]
    from pyspark.sql import functions as F

    found = {r["doc_id"]: r["s"] for r in spark.createDataFrame(new, DOCS).select("doc_id", toxicity.toxicity(F.col("text"), lexicon).alias("s")).collect()}
    assert found[1] > 0.5 and found[2] > 0.5 and max(found[3], found[4], found[5]) < 0.5


def test_secret_patterns_and_redaction(spark):
    from pyspark.sql import functions as F

    text = "ünd PassWord: 'abcdefghijkl' AKIA" + "B7" * 8 + " deadbeefdeadbeef token=short"
    assert secrets.pattern_spans(text) == [(4, 0, 27), (29, 1, 49), (50, 2, 66)]
    field = secrets.fit(np.zeros((0, 24, 6), int), np.zeros((0, 24), int))
    docs = spark.createDataFrame([(1, text), (2, None), (3, ""), (4, "plain words")], DOCS)
    found = {r["doc_id"]: r["t"] for r in docs.select("doc_id", secrets.redact(F.col("text"), field).alias("t")).collect()}
    assert found == {1: "ünd [secret]' [secret] [secret] token=short", 2: None, 3: "", 4: "plain words"}


def test_field_decodes_as_brute_force():
    rng = np.random.default_rng(4)
    field = secrets.Field(rng.normal(0, 2, (secrets.FEATURES, 3)), rng.normal(0, 1, (3, 3)))
    features = rng.integers(0, secrets.FEATURES, (7, 6))
    score = field.weights[features].sum(1)
    paths = np.stack(np.meshgrid(*[range(3)] * 7, indexing="ij"), -1).reshape(-1, 7)
    edged = np.pad(paths, ((0, 0), (1, 1)))
    totals = score[np.arange(7), paths].sum(1) + field.moves[edged[:, :-1], edged[:, 1:]].sum(1)
    assert secrets.decode(features, np.array([0, 7]), field).tolist() == paths[totals.argmax()].tolist()


def test_leaks_with_other_values(spark):
    item = "A train carrying Alice leaves at 12 km from the old town and Bob waits 7 hours there for Alice."
    texts = [item.upper().lower(), item.replace("Alice", "Carol").replace("12 km", "15 miles"), item.replace("Alice", "Carol", 1), "nothing of that kind stands in here at all", None, ""]
    found = decontamination.leaks(spark.createDataFrame(list(enumerate(["Well. " + texts[1], *texts[2:]])), DOCS), spark.createDataFrame([(7, item), (8, None)], "item_id long, text string")).collect()
    assert [(r["doc_id"], r["item_id"], r["changed"]) for r in found] == [(0, 7, True)]


def test_tokens_equal_the_tokenizer():
    encoder, rng = Encoder(TOKENIZER), random.Random(8)
    texts = ["don't 'tis  x", "日本語 text's", "<|endoftext|>hi", "", *["".join(rng.choice("''  \n\tsrelvtmdé1! -") for _ in range(rng.randint(0, 30))) for _ in range(2000)]]
    assert [ids.tolist() for ids in encoder.encode(texts)] == [e.ids for e in encoder.tokenizer.encode_batch(texts, add_special_tokens=False)]


def test_packing_is_gapless_and_tight(spark):
    docs = spark.createDataFrame([(i, " ".join(prose(i, 20 + 37 * (i % 60)))) for i in range(150)] + ODD, DOCS)
    rows = packing.pack(packing.settled(packing.tokenised_pieces(docs, TOKENIZER))).collect()
    sequences: dict[int, list] = {}
    for r in rows:
        sequences.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for places in sequences.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= packing.CAPACITY
    assert len(sequences) <= sum(r["length"] for r in rows) / packing.CAPACITY * 1.05 + 1


def test_shards_grow_only_into_the_new_one(spark):
    docs = spark.createDataFrame([(i, "") for i in range(4000)], DOCS)
    old, new = ({r["doc_id"]: r["shard"] for r in sharding.assign_shards(docs, sharding.even_tree(n)).collect()} for n in (16, 17))
    moved = {new[i] for i in old if old[i] != new[i]}
    assert moved == {16} and set(old.values()) == set(range(16))


def leaked(spark, texts: list[str], item: str) -> list[tuple[int, bool]]:
    found = decontamination.leaks(spark.createDataFrame(list(enumerate(texts)), DOCS), spark.createDataFrame([(7, item)], "item_id long, text string"))
    return sorted((r["doc_id"], r["changed"]) for r in found.collect())


def test_short_leaks_at_every_place(spark):
    six, three = "which sea is the deepest one", "name every ocean"
    assert leaked(spark, ["so " * n + six + " then" for n in range(4)], six) == [(n, False) for n in range(4)]
    assert leaked(spark, ["please name every ocean", "name every sea", "every ocean", three], three) == [(0, False), (3, False)]
    assert leaked(spark, ["what is 3 and 4", "so what is 5 and 7"], "is 5 and 7") == [(1, False)]


def test_leaks_in_any_case(spark):
    item = "In the Bakery of Anna Weber a Loaf of Rye costs 3 Coins and a Roll of Wheat costs 2 Coins"
    assert leaked(spark, [f"so {item}".upper(), item.lower(), item.title(), item.lower().replace("3", "5")], item) == [(0, False), (1, False), (2, False), (3, True)]
    assert leaked(spark, ["AND NOW: " + "the old mill stands by the river and turns all day".upper()], "the old mill stands by the river and turns all day") == [(0, False)]


def test_leaks_with_a_word_between_two_mentions(spark):
    item = "the farm of old John Smith lies north of the lake and every summer the barn where John Smith keeps hay is painted red"
    texts = [item.replace("every summer", "every single summer"), item.replace("old John Smith", "old John Paul Smith"), item.replace("John", "Jack", 1)]
    assert [i for i, _ in leaked(spark, texts, item)] == [0, 1]


def test_fingerprint_links_beside_heavy_edits(spark):
    """Heavily edited copies with small ids share bands with two lightly edited ones."""
    base, rng, rows = prose(21), random.Random(2), []
    for doc_id in [*range(200), 1000, 1001]:
        words = list(base)
        for place in rng.sample(range(len(words)), 8 if doc_id < 1000 else 1):
            words[place] = f"new{doc_id}"
        rows.append((doc_id, " ".join(words)))
    sets = {i: {tuple(t.split()[k : k + 5]) for k in range(len(base) - 4)} for i, t in rows}
    alike = {(b, a): len(sets[a] & sets[b]) / len(sets[a] | sets[b]) for a, b in combinations(sets, 2)}
    links = {(r["text_id"], r["near_id"]): r["jaccard"] for r in fingerprints.near_copies(spark.createDataFrame(rows, DOCS)).collect()}
    assert (1001, 1000) in links and all(abs(alike[pair] - j) < 1e-9 and j >= 0.8 for pair, j in links.items())
    groups = [{i: min([i, *(r["root"] for r in rows if r["node"] == i)]) for i in sets} for rows in (components(spark.createDataFrame(list(x), "a long, b long")).collect() for x in (links, [p for p, j in alike.items() if j >= 0.8]))]
    assert groups[0] == groups[1]
