"""Corpus jobs: each takes a session and the folder of the tables and returns a lazy result."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from herdlens.llm import benchmark_leaks, byte_pairs, chats, language, near_documents, personal_data, repeated_lines, repeated_passages, toxicity, url_filter
from herdlens.sources.tables import read_table


def line_dedup(spark: SparkSession, root: str) -> DataFrame:
    """Every document without the lines that near-equal an earlier one."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    return repeated_lines.dedup_lines(docs)


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Every document with its class of near copies and that class's size."""
    return (near_documents.near_duplicate_classes(read_table(spark, root, "documents"))
            .withColumnRenamed("id", "doc_id"))


def benchmark_contamination(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of a document and a benchmark item that lies inside it."""
    return (benchmark_leaks.find_leaks(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
            .withColumnRenamed("id", "doc_id"))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format conversations and sum up what their training text says when read back.

    ``turns`` holds whole messages by turn, so each row is one message event.
    """
    events = turns.select("conv_id", F.col("turn").alias("message"), F.col("turn").alias("seq"),
                          F.lit("message").alias("kind"), "role", "text")
    return chats.read_back(chats.format_events(events))


def token_digests(spark: SparkSession, root: str) -> DataFrame:
    """Encode every text with the byte-level vocabulary, decode the ids again, and sum up both."""
    return (byte_pairs.round_trips(read_table(spark, root, "documents"), byte_pairs.read_ranks())
            .withColumnRenamed("id", "doc_id"))


def language_predictions(spark: SparkSession, root: str) -> DataFrame:
    """The language of every text, by a model that never saw the held-out fifth of the documents."""
    docs = read_table(spark, root, "documents")
    held_out = (F.crc32(F.col("doc_id").cast("string")) % 5 == 0)
    model = language.train(docs.where(~held_out))
    return (language.identify(docs, model).withColumnRenamed("id", "doc_id")
            .select("doc_id", held_out.alias("held_out"), F.col("lang").alias("lang_pred"), "score"))


# Rules of the crawl: where to go in general, and what to leave out there.
URL_RULES = {"org/": "allow", "example.org/es/": "block", "example.org/en/1": "block", "com/fr/": "allow", "com/de/": "block"}

# Words that name unwanted sites in their hosts; the URLs of such sites are the unwanted examples.
UNWANTED_HOST_WORDS = ["adult", "bets", "casino", "spam"]


def url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Whether to crawl each page's URL: by rule, else by trees trained on sites known by name."""
    pages = read_table(spark, root, "pages").select("page_id", "url")
    unwanted = url_filter.host(F.col("url")).rlike(rf"(^|[.-])({'|'.join(UNWANTED_HOST_WORDS)})([.-]|$)")
    classifier = url_filter.UrlClassifier(pages.where("url is not null").withColumn("unwanted", unwanted))
    return url_filter.judge(pages, URL_RULES, classifier).withColumnRenamed("id", "page_id")


def personal_data_spans(spark: SparkSession, root: str) -> DataFrame:
    """Counts and places of personal data in every text."""
    found = personal_data.find_spans(read_table(spark, root, "documents"))
    place = F.struct("start", F.array_position(F.array(*map(F.lit, personal_data.KINDS)), F.col("kind")).alias("rank"), "end", "kind")

    def joined(spans: str) -> Column:
        return F.array_join(F.transform(F.sort_array(spans), lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    counts = [F.count_if((F.col("kind") == kind)).alias(f"n_{kind}") for kind in personal_data.KINDS]
    spans = found.groupBy("id").agg(
        *counts, F.collect_list(F.when(F.col("strict"), place)).alias("base"),
        F.collect_list(F.when(F.col("kind").isNotNull(), place)).alias("all"))
    return spans.select(F.col("id").alias("doc_id"), *[f"n_{kind}" for kind in personal_data.KINDS],
                        F.sha2(joined("base"), 256).alias("base_sha256"), joined("all").alias("spans"))


def repeated_passages_removed(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every text without the passages that stand earlier in the corpus."""
    return (repeated_passages.remove_repeats(read_table(spark, root, "documents"))
            .select(F.col("id").alias("doc_id"), "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256")))


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """How toxic every text is, by a model that never saw the labels of the held-out fifth of the documents."""
    held_out = (F.crc32(F.col("doc_id").cast("string")) % 5 == 0)
    docs = read_table(spark, root, "documents")
    model = toxicity.train(toxicity.labelled_texts(docs.where(~held_out), read_table(spark, root, "labels").where(~held_out)))
    return (toxicity.score_texts(docs, model).withColumnRenamed("id", "doc_id")
            .select("doc_id", held_out.alias("held_out"), "score", F.col("toxic").alias("predicted")))
