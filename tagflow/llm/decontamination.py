"""Find and remove benchmark passages in training documents, with built-in functions only.

Texts are normalised to words (A-Z lower-cased; letters, digits and anything outside
ASCII make words). Each benchmark item gives windows of 13 consecutive words; an item
of fewer words is one window. The windows' hashes are broadcast after their number is
checked, every document window is looked up, and a hit counts only if its words equal the
item's. Above ``BROADCAST_WINDOWS`` both sides are shuffled instead, by two 64-bit hashes
of a window and without any words; both must be equal.

Defined cases: a null or wordless text has no words and no hits; a wordless item has no
window; rows with the same id and text get the same answer; an item without an id hits
words but is not listed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .shared import unused

WINDOW = 13
BROADCAST_WINDOWS = 500_000
CHECK = 1  # seed of a window's second hash
# Characters between words: all of ASCII but digits and lower-case letters; before lower-casing, but letters.
_APART = r"\x00-\x2F\x3A-\x60\x7B-\x7F"
_APART_ANY_CASE = r"\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def lower_ascii(text: Column) -> Column:
    """Lower-case A-Z only; ``lower`` does just that where all characters are ASCII."""
    return F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(F.translate(text, _UPPER, _LOWER))


def words(text: Column) -> Column:
    """The normalised words of a text; none for null."""
    return F.array_remove(F.split(lower_ascii(F.coalesce(text, F.lit(""))), f"[{_APART}]+"), "")


def benchmark_windows(benchmark: DataFrame, id_col: str, text_col: str, window: int = WINDOW) -> DataFrame:
    """(gram, gram_words, items): each distinct window with the ids of the items that hold it."""
    own = benchmark.select(F.col(id_col).cast("string").alias("item"), words(F.col(text_col)).alias("words"))
    length = F.least(F.size("words"), F.lit(window))
    return (
        own.filter(F.size("words") > 0)
        .select("item", "words", length.alias("length"), F.explode(F.sequence(F.lit(1), F.size("words") - length + 1)).alias("at"))
        .select("item", F.slice("words", F.col("at"), F.col("length")).alias("gram_words"))
        .groupBy("gram_words")
        .agg(F.collect_set("item").alias("items"))
        .withColumn("gram", F.xxhash64("gram_words"))
        .withColumn("check", F.xxhash64(F.lit(CHECK), "gram_words"))
    )


def contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_id_col: str = "item_id",
    item_text_col: str = "text",
    window: int = WINDOW,
) -> DataFrame:
    """Per document: id, text_hash, n_words, n_hit, items (ids, sorted as text), and spans of hit words.

    ``spans`` holds (at, length) of each window found, by word position from 1; ``n_hit``
    counts the words inside any of them once.
    """
    grams = benchmark_windows(benchmark, item_id_col, item_text_col, window)
    sizes = grams.groupBy(F.size("gram_words").alias("length")).count().collect()  # one row per length, at most `window`
    lengths = sorted(r["length"] for r in sizes) or [window]
    few = sum(r["count"] for r in sizes) <= BROADCAST_WINDOWS
    own = docs.select(F.col(id_col).alias("id"), F.xxhash64(F.col(text_col)).alias("text_hash"), words(F.col(text_col)).alias("words"))
    n = F.size("words")
    # Every window of every length: number k stands for position k % n and length k / n.
    length = F.element_at(F.lit(lengths), (F.floor(F.col("k") / n) + 1).cast("int"))
    found = (
        own.filter(n >= min(lengths))
        .select("id", "text_hash", "words", F.explode(F.sequence(F.lit(0), n * len(lengths) - 1)).alias("k"))
        .withColumn("at", F.col("k") % n + 1)
        .withColumn("length", length if len(lengths) > 1 else F.lit(lengths[0]))
        .filter(F.col("at") + F.col("length") - 1 <= n)
    )
    own_words = F.slice("words", F.col("at"), F.col("length"))
    found = found.withColumn("gram", F.xxhash64(own_words))
    if few:
        found = found.join(F.broadcast(grams), "gram").filter(own_words == F.col("gram_words"))
    else:
        found = found.withColumn("check", F.xxhash64(F.lit(CHECK), own_words)).drop("words").join(grams.drop("gram_words"), ["gram", "check"])
    found = found.groupBy("id", "text_hash").agg(
        F.array_sort(F.collect_set(F.struct("at", "length"))).alias("spans"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items"),
    )
    covered = F.aggregate(
        "spans",
        F.struct(F.lit(0).alias("hit"), F.lit(1).alias("next")),
        lambda a, s: F.struct(
            (a["hit"] + F.greatest(F.lit(0), s["at"] + s["length"] - F.greatest(a["next"], s["at"]))).alias("hit"),
            F.greatest(a["next"], s["at"] + s["length"]).alias("next"),
        ),
        lambda a: a["hit"],
    )
    found = found.withColumn("n_hit", covered).withColumnsRenamed({"id": "found_id", "text_hash": "found_hash"})
    counted = own.select("id", "text_hash", n.cast("long").alias("n_words"))
    same = counted["id"].eqNullSafe(found["found_id"]) & (counted["text_hash"] == found["found_hash"])
    return counted.join(found, same, "left").select(
        "id",
        "text_hash",
        "n_words",
        F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"),
        "spans",
    )


def is_contaminated(n_hit: Column, n_words: Column) -> Column:
    """Hit words are a twentieth of the text or more."""
    return (n_hit > 0) & (20 * n_hit >= n_words)


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """The documents that are not contaminated, with all their columns."""
    found = contamination(docs, benchmark, id_col, text_col, **options)
    bad = found.filter(is_contaminated(F.col("n_hit"), F.col("n_words"))).select(
        F.col("id").alias("__bad_id"), F.col("text_hash").alias("__bad_hash")
    )
    same = docs[id_col].eqNullSafe(bad["__bad_id"]) & (F.xxhash64(docs[text_col]) == bad["__bad_hash"])
    return docs.join(bad, same, "left_anti")


def cut_passages(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """The documents with every hit word cut out, together with the separators after it."""
    found = contamination(docs, benchmark, id_col, text_col, **options).filter("n_hit > 0").distinct()
    key, text_hash, spans = (unused(docs, name) for name in ("cut_id", "cut_hash", "cut_spans"))
    found = found.select(F.col("id").alias(key), F.col("text_hash").alias(text_hash), F.col("spans").alias(spans))
    same = docs[id_col].eqNullSafe(found[key]) & (F.xxhash64(docs[text_col]) == found[text_hash])
    kept = F.filter(
        F.regexp_extract_all(text_col, F.lit(f"[^{_APART_ANY_CASE}]+[{_APART_ANY_CASE}]*"), F.lit(0)),
        lambda piece, i: ~F.exists(spans, lambda s: (i + 1 >= s["at"]) & (i + 1 < s["at"] + s["length"])),
    )
    lead = F.regexp_extract(text_col, f"^[{_APART_ANY_CASE}]*", 0)
    text = F.when(F.col(spans).isNull(), F.col(text_col)).otherwise(F.concat(lead, F.array_join(kept, "")))
    return docs.join(found, same, "left").withColumn(text_col, text).drop(key, text_hash, spans)
