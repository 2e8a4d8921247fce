"""Benchmark items that leaked into documents, also with other numbers, names or units.

Texts become templates: lower-case words with one placeholder for every
number, one for every name inside a sentence and one for a unit after a number.
Capitals tell names, so texts are also compared as loose words, in which only
numbers have a placeholder: these are the same in any case.
Windows of six words, at every word, are looked up in a table of all
windows of the benchmark; a shorter item is one window. A window that is mostly
numbers would look like any other table of numbers, so it is looked up with its
own numbers. Where a window is found, the whole item is laid beside the document: most
of its words must be there, and its slots must be filled consistently, each
value of the item always by the same value of the document. That is judged where
the two really run alike, not where a placeholder meets another by chance.

All of it is DataFrame functions.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salescast.llm.tables import read_table, settled, small

WINDOW = 6
SHARE = 0.6
#: Columns of words in which windows are looked up.
FORMS = ["template", "loose"]

NUMBER, UNIT, NAME = "0", "\ue001", "\ue002"
# Units that follow a number.
UNITS = "mm|cm|m|km|in|ft|mi|mg|g|kg|lb|lbs|oz|ml|l|s|ms|min|h|hr|hrs|hours|minutes|seconds|days|weeks|months|years|meters|metres|miles|feet|inches|grams|pounds|dollars|cents|euros|percent|eur|usd|kmh|mph|degrees"
_IN_NUMBER = r"[.,](?<=\d[.,])(?=\d)"
_AFTER_NUMBER = rf"(\d) ?({UNITS})(?![\p{{L}}\p{{N}}])"
_NAME = r"\p{Lu}(?<=[\p{L}\p{N},;] \p{Lu})(\p{L}*)"
_GAP = r"[^\p{L}\p{N}]+"


def _marked(text: Column) -> Column:
    """The text with a mark before every unit and name; numbers lose their separators."""
    named = F.regexp_replace(F.coalesce(text, F.lit("")), _NAME, NAME + "$0")
    return F.regexp_replace(F.regexp_replace(named, _IN_NUMBER, ""), _AFTER_NUMBER, "$1 " + UNIT + "$2")


def _words(marked: Column) -> Column:
    return F.array_remove(F.split(F.lower(marked), _GAP), "")


def _template(marked: Column) -> Column:
    """The words with placeholders for their values, one for one."""
    return _words(F.regexp_replace(F.regexp_replace(marked, f"([{UNIT}{NAME}])\\p{{L}}+", "$1"), r"\d+", NUMBER))


def _plain(marked: Column) -> Column:
    """The words without marks, one for one."""
    return _words(F.translate(marked, UNIT + NAME, ""))


def _loose(marked: Column) -> Column:
    """The words with a placeholder for their numbers only, one for one."""
    return _words(F.regexp_replace(F.translate(marked, UNIT + NAME, ""), r"\d+", NUMBER))


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """`body` of a value that is worked out once, however often a lambda inside uses it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def _firm(kinds: Column, least: Column) -> Column:
    """Marks slots that may match by chance with c instead of s: those in runs of fewer than `least` places, or beside a place that differs (x)."""
    inner = F.regexp_replace(kinds, r"s(?=s*x)|(?<=x)s|\G(?<!^)s", "c")  # \G: right after another such slot
    runs = F.transform(F.split(inner, "x", -1), lambda run: F.when(F.length(run) < least, F.translate(run, "s", "c")).otherwise(run))
    return F.array_join(runs, "x")


def _window(form: str, length: int) -> Column:
    """Hash of the window of `form` that starts at word `at`."""
    return F.xxhash64(*[F.get(form, F.col("at") + i) for i in range(length)])


def _windows(texts: DataFrame, lengths: list[int], forms: list[str]) -> DataFrame:
    """Hash (`window`) and place (`at`) of every window of these lengths, in each of the forms."""
    size, at = F.size(forms[0]), F.col("at")
    placed = texts.where(size >= min(lengths)).withColumn("at", F.explode(F.sequence(F.lit(0), size - min(lengths))))
    hashes = []
    for length in lengths:
        first, *more = [_window(form, length) for form in forms]
        hashes += [F.when(at + length <= size, h) for h in [first, *[F.when(h != first, h) for h in more]]]
    return placed.select(*[c for c in texts.columns if c not in forms], "at", F.explode(F.array(*hashes)).alias("window")).where("window IS NOT NULL")


def _item_windows(item: DataFrame, length: int) -> DataFrame:
    """The first place (`item_at`) of every different window of items with windows of this length.

    A window counts in each of the FORMS in which no more than half of it are
    placeholders; `own` marks windows that are looked up with their own numbers instead.
    """
    placed = item.where(F.least(F.size("template"), F.lit(WINDOW)) == length).withColumn("at", F.explode(F.sequence(F.lit(0), F.size("template") - length)))
    filled = {form: sum((F.get(form, F.col("at") + i) != F.get("item_words", F.col("at") + i)).cast("int") for i in range(length)) for form in FORMS}
    telling = [F.struct(F.when(2 * filled[form] <= length, _window(form, length)).alias("window"), F.lit(False).alias("own")) for form in FORMS]
    own = F.struct(F.when(2 * filled["loose"] > length, _window("item_words", length)).alias("window"), F.lit(True).alias("own"))
    each = placed.select("item_id", "item_hash", "at", F.inline(F.array(*telling, own))).where("window IS NOT NULL")
    return each.groupBy("item_id", "item_hash", "window").agg(F.min("at").alias("item_at"), F.bool_or("own").alias("own"))


def leaks(docs: DataFrame, benchmark: DataFrame, share: float = SHARE) -> DataFrame:
    """One row per document and benchmark item that stands in it.

    `docs` needs doc_id and text, `benchmark` item_id and text. Returns doc_id,
    text_hash, item_id, n_words (of the item), matched (words of it found),
    slots (of the item) and changed (true if the values differ from the item's).
    Null texts and items without words match nothing. An item of fewer than six
    words must be there whole. More than half of what is found must be the item's
    own words and values: other numbers in a table of numbers are no leak.
    Every item matches by itself; a repeated item_id with other texts counts once.
    """
    marked = benchmark.where("text IS NOT NULL").dropDuplicates(["item_id", "text"]).select("item_id", _marked(F.col("text")).alias("marked"))
    keyed = docs.where("text IS NOT NULL").select("doc_id", "text", F.xxhash64("text").alias("text_hash"))

    item = marked.select("item_id", F.xxhash64("marked").alias("item_hash"), _template(F.col("marked")).alias("template"), _loose(F.col("marked")).alias("loose"), _plain(F.col("marked")).alias("item_words"))
    items = small(item.withColumnsRenamed({"template": "item_template", "loose": "item_loose"}), "item_words")
    length = F.least(F.size("template"), F.lit(WINDOW))
    lengths = sorted(r[0] for r in item.select(length).distinct().collect() if r[0]) or [WINDOW]
    known = settled(reduce(DataFrame.unionByName, [_item_windows(item, n) for n in lengths]))
    forms = {"template": _template, "loose": _loose} | ({"plain": _plain} if known.where("own").take(1) else {})
    read = keyed.select("text_hash", _marked(F.col("text")).alias("marked"))
    probes = _windows(read.select("text_hash", *[form(F.col("marked")).alias(name) for name, form in forms.items()]), lengths, list(forms))
    # Of a window that a text repeats, the first place stands for all: the item's other windows find any other copy.
    places = probes.join(small(known), "window").groupBy("text_hash", "item_id", "item_hash", "window").agg((F.min("at") - F.min("item_at")).alias("shift"))
    hits = small(settled(places.select("text_hash", "item_id", "item_hash", "shift").distinct()))

    def lay(v: Column) -> Column:
        """Item word i beside document word i + shift; get() is null beyond the ends."""
        places = F.sequence(F.lit(0), F.size(v["item_words"]) - 1)
        alike = lambda i, form: F.coalesce(F.get(v[f"item_{form}"], i) == F.get(v[form], i + v["shift"]), F.lit(False))
        is_slot = lambda i: F.get(v["item_template"], i) != F.get(v["item_words"], i)
        kinds = F.transform(places, lambda i: F.when(~(alike(i, "template") | alike(i, "loose")), "x").when(is_slot(i), "s").otherwise("w"))
        pair = lambda i, kind: F.struct(i.alias("at"), kind.alias("kind"), F.get(v["item_words"], i).alias("asked"), F.get(v["words"], i + v["shift"]).alias("found"))
        pairs = F.transform(F.split(_firm(F.array_join(kinds, ""), F.least(F.size(places), F.lit(WINDOW))), ""), lambda kind, i: pair(i, kind))
        return _let(F.filter(pairs, lambda p: p["kind"].isin("w", "s", "c")), judge)

    def judge(pairs: Column) -> Column:
        """What is alike, without the chance matches that contradict another slot."""
        slots = F.filter(pairs, lambda p: p["kind"] != "w")
        against = lambda p: F.exists(slots, lambda q: (q["asked"] == p["asked"]) & (q["found"] != p["found"]))
        stays = F.filter(pairs, lambda p: (p["kind"] != "c") | ~against(p))
        values = lambda kinds: F.array_distinct(F.transform(F.filter(stays, lambda p: p["kind"].isin(*kinds)), lambda p: F.struct(p["asked"], p["found"])))
        return F.struct(F.transform(stays, lambda p: p["at"]).alias("same"), values("s").alias("firm"), values("sc").alias("values"), F.size(F.filter(stays, lambda p: p["asked"] == p["found"])).alias("equal"), F.size(F.filter(stays, lambda p: p["kind"] != "w")).alias("slots"))

    marked_text = _marked(F.col("text"))
    beside = F.struct("shift", "item_template", "item_loose", "item_words", _template(marked_text).alias("template"), _loose(marked_text).alias("loose"), _plain(marked_text).alias("words"))
    laid = (
        keyed.join(hits, "text_hash").join(items, ["item_id", "item_hash"])
        .select("doc_id", "text_hash", "item_id", "item_hash", F.size("item_words").alias("n_words"), F.explode(F.array(_let(beside, lay))).alias("laid"))
        .select("*", "laid.*")
        .withColumn("consistent", F.size("firm") == F.size(F.array_distinct(F.col("firm.asked"))))
        .withColumn("changed", F.exists("values", lambda v: v["asked"] != v["found"]))
    )
    whole = (F.col("n_words") >= WINDOW) | (F.size("same") == F.col("n_words"))
    told = 2 * F.col("equal") > F.size("same")
    # A word added or lost inside the passage moves the rest of it, so an item can match in parts.
    found = laid.where(F.col("consistent") & whole & told).groupBy("doc_id", "text_hash", "item_id", "item_hash").agg(
        F.max("n_words").alias("n_words"),
        F.size(F.array_distinct(F.flatten(F.collect_set("same")))).alias("matched"),
        F.max("slots").alias("slots"),
        F.max_by("changed", F.struct(F.size("same"), ~F.col("changed"))).alias("changed"),
    )
    best = F.max_by(F.struct("n_words", "matched", "slots", "changed"), F.col("matched") / F.col("n_words"))
    return found.where(F.col("matched") >= share * F.col("n_words")).groupBy("doc_id", "text_hash", "item_id").agg(best.alias("best")).select("doc_id", "text_hash", "item_id", "best.*")


def without_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents in which no benchmark item stands, with all their columns."""
    found = small(settled(leaks(docs, benchmark).select(F.col("text_hash").alias("_leaked")).distinct()))
    return docs.join(found, F.xxhash64(docs["text"]) == found["_leaked"], "left_anti")


def leaked_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document in which benchmark items stand, one row per item."""
    return leaks(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark")).drop("text_hash")
