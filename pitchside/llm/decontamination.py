"""Finding benchmark questions in documents, also with other names and numbers in them.

Texts are turned into templates: numbers, units and names become placeholders.
Which words are names depends on how a text is capitalised, so each text has
two templates: one without names, which finds copies in other capitals, and
one with all capitalised words as names.  A document shares a window of words
with a question if either template agrees there.
The placeholders' values are then compared: each value of the question must
stand for one value of the document throughout, and the other way round.
Everything runs as DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchside.llm.common import stored
from pitchside.operators.joins import broadcast_if_small
from pitchside.sources.tables import read_table

WINDOW_WORDS = 8
# Shorter questions are looked for as a whole and in their exact wording; of fewer words than this, not at all,
# since such phrases stand in ordinary prose.
LEAST_ITEM_WORDS = 4
# Share of a question's windows that a document must hold,
LEAST_SHARE = 0.5
# or the number that is enough whatever the question's length: those in 30 words copied in one piece.
ENOUGH_WINDOWS = 23

# Units that count as such when they follow a number.
UNITS = (
    "mm|cm|m|km|inches|inch|feet|foot|yards|miles|mile|mg|g|kg|grams|tons|pounds|ounces|ml|l|liters|litres|gallons|"
    "seconds|minutes|hours|hour|days|day|weeks|months|years|year|percent|dollars|dollar|cents|euros|euro|kmh|mph|"
    "meters|metres|kilometers|kilograms|degrees"
).split("|")
# No word of a text can be one of the others: numbers become 0, and 0 never has letters.
NUMBER, UNIT, NAME = "0", "0u", "0n"


def plain_words(text: Column) -> Column:
    """Words in lower case; a number with separators is one word, and a number glued to letters is apart from them."""
    joined = F.regexp_replace(text, r"(?<=\p{N})[.,](?=\p{N})", "")
    return _split(F.lower(F.regexp_replace(joined, r"\p{N}+", " $0 ")))


def numbered_words(text: Column) -> Column:
    """The same words as they are capitalised, with every number as its placeholder."""
    return _split(F.regexp_replace(text, r"\p{N}+(?:[.,]\p{N}+)*", f" {NUMBER} "))


def _split(text: Column) -> Column:
    return F.array_remove(F.split(text, r"[^\p{L}\p{N}]+"), "")


def word_codes(words: str) -> Column:
    """For each of the ``numbered_words`` in a column, a hash of it in lower case (or of its unit) and whether it may be a name."""
    def code(word: Column, at: Column) -> Column:
        measures = (F.get(words, at - 1) == NUMBER) & word.isin(UNITS)
        first = F.ascii(word)
        # Only letters beyond ASCII need the slower test.
        capital = F.when(first < 128, first.between(65, 90)).otherwise(F.substring(word, 1, 1) != F.lower(F.substring(word, 1, 1)))
        return F.struct(
            F.xxhash64(F.when(measures, UNIT).otherwise(F.lower(word))).alias("word"),
            (capital & (F.length(word) > 1)).alias("name"),
        )

    return F.transform(words, code)


def _windows(texts: DataFrame, window_words: int) -> DataFrame:
    """Adds ``at``, ``size`` and ``window``: hashes of the words from each place on, in both templates and in all short sizes.

    Needs a column ``codes``.  Windows that reach beyond the end are included;
    they equal no window that doesn't.
    """
    def window(size: int, named: bool) -> Column:
        codes = [F.get("codes", F.col("at") + k) for k in range(size)]
        words = [F.when(c["name"], F.xxhash64(F.lit(NAME))).otherwise(c["word"]) if named else c["word"] for c in codes]
        return F.struct(F.lit(size).alias("size"), F.xxhash64(F.lit(size), *words).alias("window"))

    # Places are exploded rather than words: the hashes then run in generated code over the text's one array.
    placed = texts.select("*", F.explode(F.sequence(F.lit(0), F.greatest(F.size("codes") - 1, F.lit(0)))).alias("at"))
    short = [window(size, False) for size in range(LEAST_ITEM_WORDS, window_words)]
    return placed.select("*", F.inline(F.array(window(window_words, False), window(window_words, True), *short)))


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    least_share: float = LEAST_SHARE,
    enough_windows: int = ENOUGH_WINDOWS,
) -> DataFrame:
    """One row per document and benchmark item that it holds at least ``least_share`` or ``enough_windows`` windows of.

    ``item_windows`` counts the item's windows and ``n_windows`` those found.
    ``changed`` counts the names, numbers and units that differ.  ``text_key``
    is a checksum of the document's text.  An item under ``window_words``
    words is one window, found only with nothing changed; items under
    ``LEAST_ITEM_WORDS`` words are never found.  Null and empty texts hold
    nothing, repeated rows are reported once, and an empty table on either
    side gives no rows.
    """
    n_words = F.size("item_codes")
    items = stored(
        benchmark.select("item_id", plain_words("text").alias("item_plain"), numbered_words("text").alias("_words"))
        .select("item_id", "item_plain", word_codes("_words").alias("item_codes"))
        .filter(n_words >= LEAST_ITEM_WORDS)
        .dropDuplicates(["item_id"]),
        "benchmark",
    )
    whole = F.col("at") + F.col("size") <= F.size("codes")
    item_windows = (
        _windows(items.select("item_id", F.col("item_codes").alias("codes")), window_words)
        .filter(whole & (F.col("size") == F.least(F.size("codes"), F.lit(window_words))))
        .select("item_id", F.col("at").alias("item_at"), "window")
        .distinct()
    )

    texts = docs.select("doc_id", F.md5(F.col("text").cast("binary")).alias("text_key"), "text")
    coded = texts.select("doc_id", "text_key", numbered_words("text").alias("_words")).select(
        "doc_id", "text_key", word_codes("_words").alias("codes")
    )
    windows = _windows(coded, window_words).select("doc_id", "text_key", "at", "window")
    found = windows.join(broadcast_if_small(item_windows), "window")
    # A copy of an item lies on one shift: the distance between a word's place in the document and in the item.
    aligned = stored(
        found.groupBy("doc_id", "text_key", "item_id", (F.col("at") - F.col("item_at")).alias("shift")).agg(
            F.collect_set("item_at").alias("places")
        ),
        "alignments",
    )

    held = texts.join(broadcast_if_small(aligned.select("text_key").distinct()), "text_key", "left_semi")
    one_each = held.groupBy("text_key").agg(F.first("text").alias("text")).select("text_key", plain_words("text").alias("doc_plain"))
    compared = aligned.join(one_each, "text_key").join(items, "item_id").withColumn("slots", _slots(window_words))
    values = lambda side: F.size(F.array_distinct(F.transform("slots", lambda s: s[side])))
    pairs = F.size(F.array_distinct("slots"))
    consistent = compared.filter((pairs == values("item")) & (pairs == values("doc")))
    changed = F.size(F.filter(F.array_distinct("slots"), lambda s: s["item"] != s["doc"]))
    return (
        consistent.select(
            "doc_id", "text_key", "item_id", "places", changed.alias("changed"),
            F.greatest(n_words - window_words + 1, F.lit(1)).alias("item_windows"), (n_words < window_words).alias("short"),
        )
        .filter(~F.col("short") | (F.col("changed") == 0))
        .groupBy("doc_id", "text_key", "item_id")
        .agg(
            F.size(F.array_distinct(F.flatten(F.collect_list("places")))).alias("n_windows"),
            F.max("item_windows").alias("item_windows"),
            F.min("changed").alias("changed"),
        )
        .filter(F.col("n_windows") >= F.least(least_share * F.col("item_windows"), F.lit(enough_windows)))
        .select("doc_id", "item_id", "n_windows", "item_windows", "changed", "text_key")
    )


def _slots(window_words: int) -> Column:
    """Values that stand at the same placeholder in the item and in the document, over the windows found."""
    covered = F.array_distinct(F.flatten(F.transform("places", lambda p: F.sequence(p, p + (window_words - 1)))))
    code = lambda i: F.get("item_codes", i)
    at_placeholder = F.filter(
        covered, lambda i: code(i)["name"] | code(i)["word"].isin(F.xxhash64(F.lit(NUMBER)), F.xxhash64(F.lit(UNIT)))
    )
    return F.transform(
        at_placeholder,
        lambda i: F.struct(F.get("item_plain", i).alias("item"), F.get("doc_plain", i + F.col("shift")).alias("doc")),
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no benchmark item; all columns stay."""
    leaked = stored(find_leaks(docs, benchmark).select(F.col("text_key").alias("_key")).distinct(), "leaked_texts")
    return docs.join(broadcast_if_small(leaked), F.md5(docs["text"].cast("binary")) == leaked["_key"], "left_anti")


def run_decontamination(spark: SparkSession, tables: str) -> DataFrame:
    return find_leaks(read_table(spark, tables, "documents"), read_table(spark, tables, "benchmark"))
