"""Ready-to-run jobs of the training-data operators: ``(spark, tables_folder)`` to a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from . import byte_bpe, decontamination, fingerprints, html_text, language_id, language_model, line_dedup, mixing, ngram_join, toxicity, url_filter

URL_RULES = (
    url_filter.Rule("com", "/", "allow"),
    url_filter.Rule("example.com", "/en/", "block"),
    url_filter.Rule("www.example.com", "/en/", "allow"),
    url_filter.Rule("net", "/es/", "block"),
    url_filter.Rule("net", "/fr/", "block"),
)


def _table(spark: SparkSession, tables: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables}/{name}.parquet")


def document_fingerprints(spark: SparkSession, tables: str) -> DataFrame:
    """Fingerprints of all documents and of their edited texts, with likenesses."""
    return fingerprints.neighbour_likeness(_table(spark, tables, "documents"))


def url_verdicts(spark: SparkSession, tables: str) -> DataFrame:
    """Host, path, rule and verdict of every page."""
    return url_filter.judge_urls(_table(spark, tables, "pages"), URL_RULES).select(
        F.col("id").alias("page_id"), "host", "path", "rule", "verdict", "template"
    )


def source_mix(spark: SparkSession, tables: str) -> DataFrame:
    """Words taken of every document in a mix of all sources, in training order."""
    mixed = mixing.in_training_order(mixing.mix(_table(spark, tables, "documents")))
    return mixed.select(F.col("id").alias("doc_id"), "size", "source_size", "target", "taken", "position")


def benchmark_contamination(spark: SparkSession, tables: str) -> DataFrame:
    """Words of every document that lie in benchmark passages, and the items they come from."""
    found = decontamination.contamination(_table(spark, tables, "documents"), _table(spark, tables, "benchmark"))
    return found.select(
        F.col("id").alias("doc_id"),
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        decontamination.is_contaminated(F.col("n_hit"), F.col("n_words")).alias("contaminated"),
    )


def document_languages(spark: SparkSession, tables: str) -> DataFrame:
    """The language of every document, predicted by profiles of four fifths of the labelled ones."""
    docs = _table(spark, tables, "documents").select("doc_id", "text", "lang")
    out = language_id.held_out(F.col("doc_id"), 5, 0)
    profiles = language_id.learn_profiles(docs.filter(~out))
    found = language_id.identify(docs.select("doc_id", "text"), profiles)
    return found.select("doc_id", out.alias("held_out"), "lang_pred", F.col("lang_score").alias("score"))


def repeated_line_removal(spark: SparkSession, tables: str) -> DataFrame:
    """Lines of every document, those dropped as repeats, and a digest of what is left."""
    docs = _table(spark, tables, "documents").select("doc_id", "text")
    kept = F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256")
    return line_dedup.drop_repeated_lines(docs).select("doc_id", "n_lines", "n_dropped", kept)


def document_toxicity(spark: SparkSession, tables: str) -> DataFrame:
    """A toxicity score for every document, learnt from labels of four fifths of them."""
    docs = _table(spark, tables, "documents").select("doc_id", "text")
    out = language_id.held_out(F.col("doc_id"), 5, 0)
    labels = _table(spark, tables, "labels").select("doc_id", "toxic").filter(~out)
    model = toxicity.learn_toxicity(docs.filter(~out), labels)
    score = F.col("toxicity")
    scored = toxicity.score_toxicity(docs, model)
    return scored.select("doc_id", out.alias("held_out"), score.alias("score"), (score >= 0.5).cast("int").alias("predicted"))


def page_text(spark: SparkSession, tables: str) -> DataFrame:
    """The main text of every page."""
    pages = _table(spark, tables, "pages").select("page_id", "url", "html")
    found = html_text.extract_text(pages, html_text.learn_labeller(pages))
    return found.select("page_id", "url", F.col("main_text").alias("text"), F.length("main_text").cast("long").alias("n_chars"))


def near_duplicate_groups(spark: SparkSession, tables: str) -> DataFrame:
    """Documents that share 85 % of their four-word shingles, directly or through others."""
    found = ngram_join.near_duplicates(_table(spark, tables, "documents"), overlap=ngram_join.Overlap(width=4, percent=85))
    return found.withColumnRenamed("id", "doc_id")


def text_log_probabilities(spark: SparkSession, tables: str) -> DataFrame:
    """Log probabilities of every document by a language model learnt from six sevenths of them."""
    docs = _table(spark, tables, "documents").select("doc_id", "text")
    out = language_id.held_out(F.col("doc_id"), 7, 2)
    training = docs.filter(~out)
    vocabulary = language_model.count_words(training)
    scored = language_model.score_texts(docs, vocabulary, language_model.learn_weights(training)).withColumnRenamed("id", "doc_id")
    return scored.select(
        "doc_id", out.alias("held_out"), "n_tokens", "n_known", F.lit(vocabulary.tokens).cast("long").alias("train_tokens"), "base_score", "score"
    )


def token_ids(spark: SparkSession, tables: str, ranks: str | None = None) -> DataFrame:
    """Digests of every document's token ids and of the text they decode to.

    ``ranks`` is a vocabulary's rank file, by default the one for many languages in TOKENIZER_DIR.
    """
    words = byte_bpe.read_vocabulary(ranks or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    encoded = byte_bpe.encode(_table(spark, tables, "documents").select("doc_id", "text"), words).drop("text")
    n_tokens = (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens")
    return byte_bpe.decode(encoded, words).select(
        "doc_id", n_tokens, F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256")
    )
