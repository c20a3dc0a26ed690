"""Groups spelling variants: words that differ by one letter from a far more frequent word.

Pairs of words within one edit are found with asymmetric chunks. The longer word of a pair (either,
if they are equally long) contributes two disjoint chunks, half its length each, from its start
and its end; the other contributes all its grams of that length with their positions. One edit
spoils one chunk at most and moves the other by one place at most, so words within one edit share a
chunk at places that differ by one at most. All pairs that do are compared in full.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.session import work_dir

LETTERS = "[A-Za-zÀ-ÿ]+"
LEAST_LENGTH = 6
LEAST_COUNT = 5
# How many times as frequent as its variants a form has to be.
RATIO = 5
# Chunks of one key that a task compares with the grams of that key.
BLOCK = 2_000


def word_runs(docs: DataFrame) -> DataFrame:
    """doc_id and word for every run of letters (ASCII and Latin-1), with A to Z in lower case. A null text has none."""
    words = F.explode(F.regexp_extract_all(F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(LETTERS), 0))
    return docs.select("doc_id", words.alias("word"))


def near_words(words: DataFrame, block: int = BLOCK) -> DataFrame:
    """Every pair of ``words`` (word, n) that one inserted, deleted or replaced letter turns into each other, once.

    Returns a, n_a, b and n_b, where a is not the shorter word. Words have two letters at least. A
    chunk that very many words share is spread over tasks.
    """
    sized = words.select("word", "n", F.length("word").alias("length"))
    half = "cast(floor(length / 2) as int)"
    chunks = sized.selectExpr(
        "word as a", "n as n_a", "length", f"explode(array(struct(0 as place, substring(word, 1, {half}) as chunk), struct(length - {half} as place, right(word, {half}) as chunk))) as c"
    ).select("a", "n_a", "length", "c.*")
    # grams of the length that chunks of an equally long word have, and of one that is longer by one
    partner = sized.selectExpr("word as b", "n as n_b", "length as own", "explode(array(length, length + 1)) as length")
    grams = partner.selectExpr("*", f"explode(sequence(0, own - {half})) as at").selectExpr(
        "b", "n_b", "length", f"substring(b, at + 1, {half}) as chunk", "at", f"explode(array(0, length - {half})) as place"
    )
    # a gram further than one place from both chunks meets none
    grams = grams.where("abs(at - place) <= 1").drop("at")
    key = ["length", "place", "chunk"]
    frequent = chunks.groupBy(*key).count().where(F.col("count") > block)
    frequent = frequent.select(*key, F.ceil(F.col("count") / block).cast("int").alias("parts"))
    chunks = chunks.join(frequent, key, "left").withColumn("part", F.expr("pmod(hash(a), coalesce(parts, 1))")).drop("parts")
    grams = grams.join(frequent, key, "left").withColumn("part", F.explode(F.expr("sequence(0, coalesce(parts, 1) - 1)"))).drop("parts")
    once = (F.length("a") > F.length("b")) | (F.col("a") > F.col("b"))
    close = F.levenshtein("a", "b", 1) == 1
    return chunks.join(grams, [*key, "part"]).where(once & close).select("a", "n_a", "b", "n_b").distinct()


def spelling_variants(
    words: DataFrame, least_length: int = LEAST_LENGTH, least_count: int = LEAST_COUNT, ratio: int = RATIO
) -> DataFrame:
    """The usual form of every frequent word in ``words`` (column word, one row per occurrence).

    Words of at least ``least_length`` letters and ``least_count`` occurrences take part. Returns one
    row per word: word; form, its most frequent near word (ties: the first in code-point order) if that
    occurs ``ratio`` times as often, else null; root, where forms lead in the end (the word itself without
    a form); n, its occurrences; n_near, how many near words it has; form_n, the form's occurrences.
    Nulls are left out, other columns ignored; no words give no rows.
    """
    spark = words.sparkSession

    def stored(name: str, rows: DataFrame) -> DataFrame:
        path = work_dir(spark, name)
        rows.write.parquet(path)
        return spark.read.schema(rows.schema).parquet(path)

    counted = words.where(F.length("word") >= least_length).groupBy("word").agg(F.count("*").alias("n"))
    counted = stored("words", counted.where(F.col("n") >= least_count))
    pairs = stored("near_words", near_words(counted))
    near = pairs.selectExpr("a as word", "b as near", "n_b as near_n").union(pairs.selectExpr("b", "a", "n_a"))
    best = near.groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct(-F.col("near_n"), "near")).alias("best"))
    best = best.select("word", "n_near", F.col("best.near").alias("form"), (-F.col("best.col1")).alias("form_n"))
    found = counted.join(best, "word", "left")
    usual = F.col("form_n") >= ratio * F.col("n")
    found = found.select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(usual, F.col("form")).alias("form"), F.when(usual, F.col("form_n")).alias("form_n")
    )
    found = stored("forms", found)
    # a form is more frequent than its word, so chains are short; each round doubles the steps taken
    roots = found.where("form is not null").select("word", F.col("form").alias("root"))
    while True:
        ahead = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        if roots.join(ahead, "root", "left_semi").isEmpty():
            break
        roots = stored("roots", roots.join(ahead, "root", "left").select("word", F.coalesce("further", "root").alias("root")))
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
