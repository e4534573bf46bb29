"""The operators with production settings, each over the whole tables of a folder."""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetgrid.llm import (decontaminate, exact_copies, importance, jaccard, licences, phrases, pieces, quality, repeats,
                           sharding, token_counts, token_files, url_reputation)
from fleetgrid.llm.tables import read
from fleetgrid.session import new_scratch_path


def exact_copy_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which document of each group of equal texts stays."""
    return exact_copies.find_copies(read(spark, tables_dir, "documents"))


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document repeat passages of the benchmark items."""
    found = decontaminate.find_contamination(read(spark, tables_dir, "documents"), read(spark, tables_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", "n_items",
                        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"))


def held_out(doc_id: str = "doc_id") -> Column:
    """A third of the documents, never used for fitting."""
    return F.crc32(F.col(doc_id).cast("string")) % 3 == 1


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely each document is of good quality, learned from two thirds of the labels."""
    return score_quality(read(spark, tables_dir, "documents"), read(spark, tables_dir, "documents"),
                         read(spark, tables_dir, "labels"))


def score_quality(docs: DataFrame, labelled: DataFrame, labels: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """``doc_id, held_out, score, predicted`` and the columns named by ``keep``."""
    known = labels.filter(~held_out()).select("doc_id", F.col("quality").alias("label"))
    return (quality.score(docs, quality.fit(labelled, known), keep=keep)
            .select("doc_id", held_out().alias("held_out"), "score",
                    (F.col("score") >= 0.5).cast("int").alias("predicted"), *keep))


# Longest fitting rule first; everything else is left to the reputation of the host.
ADDRESS_RULES = [("com/", "allow"), ("example.com/en/", "block"), ("www.example.com/en/", "allow"),
                 ("net/es/", "block"), ("net/fr/", "block")]


# Scripts, styles, comments, tags and character references.
MARKUP = r"(?is)<(script|style)\b.*?</\1\s*>|<!--.*?-->|<[^>]*>|&#?[a-z0-9]+;"


def page_outcomes(pages: DataFrame, labelled: DataFrame, labels: DataFrame) -> DataFrame:
    """``host, good`` for every page with text: 1 where its own text looks like the documents labelled as good."""
    texts = (pages.select(url_reputation.host_of(F.col("url")).alias("doc_id"),
                          F.trim(F.regexp_replace("html", MARKUP, " ")).alias("text")).filter("text <> ''"))
    model = quality.fit(labelled, labels.select("doc_id", F.col("quality").alias("label")))
    return quality.score(texts, model).select(F.col("doc_id").alias("host"), (F.col("score") >= 0.5).cast("int").alias("good"))


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which pages to keep by their address: by the rules, else by how good the pages of their host are."""
    pages = read(spark, tables_dir, "pages")
    outcomes = page_outcomes(pages, read(spark, tables_dir, "documents"), read(spark, tables_dir, "labels"))
    return url_reputation.judge_pages(pages, outcomes, ADDRESS_RULES)


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What every document keeps when passages that occurred before are cut."""
    return (repeats.remove_repeats(read(spark, tables_dir, "documents"))
            .select("doc_id", "n_words", "n_removed", "kept_sha256"))


def tokenizer(name: str) -> str:
    """A tokenizer file in the folder that TOKENIZER_DIR names on every machine."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def token_file_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes the token ids of all documents to ORC files and tells where each document lies."""
    path = new_scratch_path(spark, "token-files")
    token_files.write_token_files(read(spark, tables_dir, "documents"), path, tokenizer("byte_bpe_50k.json"))
    return token_files.read_token_index(spark, path)


def section_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens of every line of every document."""
    return token_counts.count_section_tokens(read(spark, tables_dir, "documents"), tokenizer("byte_bpe_50k.json"))


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share at least 85 % of their four-word runs, directly or through others."""
    return jaccard.link_similar(read(spark, tables_dir, "documents"))


def licence_notices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which licences the documents name."""
    docs = read(spark, tables_dir, "documents")
    return licences.find_licences(docs, licences.train(spark, docs))


def piece_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The piece ids of every document, and a digest of the text that they decode to."""
    return encode_pieces(read(spark, tables_dir, "documents"))


def encode_pieces(docs: DataFrame) -> DataFrame:
    model = tokenizer("piece_bpe_32k.model")
    return pieces.decode(pieces.encode(docs, model), model).select(
        "doc_id", F.size("ids").alias("n_tokens"), "ids", F.sha2("text", 256).alias("decoded_sha256"))


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which of eight equal shards each document belongs to; its id and the number of shards decide."""
    return sharding.assign_shards(read(spark, tables_dir, "documents"), [1.0] * 8).select(
        "doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard")


def collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2000 phrases of two or three words that hold together best in each language."""
    return phrases.find_phrases(read(spark, tables_dir, "documents"))


def target_sample(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A tenth of the longer documents, drawn by their likeness to the benchmark items."""
    drawn = importance.resample(read(spark, tables_dir, "documents"), read(spark, tables_dir, "benchmark"), longest=1, seed=2024)
    return drawn.select("doc_id", "n_features", "weight", "score", "rank")
