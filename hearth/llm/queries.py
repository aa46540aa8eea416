"""Jobs over a folder of tables: each reads its whole table and returns one operator's full result."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearth.llm import (
    byte_pairs,
    decontamination,
    embedding_links,
    language_id,
    near_duplicates,
    page_text,
    quality_gam,
    repeated_lines,
    repeated_passages,
    source_mix,
    token_frames,
)
from hearth.session import checkpoint_root
from hearth.sources.tables import read_table

SOURCE_WEIGHTS = (5, 2, 1)
END_ID = 2
HELD_OUT_QUALITY, HELD_OUT_LANGUAGE = (4, 2), (5, 0)  # checksum of the id modulo the first is the second


def tokenizer_path() -> str:
    """Vocabulary file of the byte-level tokenizer in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def _documents(spark: SparkSession, root: str) -> DataFrame:
    checkpoint_root(spark)
    return read_table(spark, root, "documents")


def _held_out(fold: tuple[int, int]):
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % fold[0] == fold[1], F.lit(False)).alias("held_out")


def similar_line_groups(spark: SparkSession, root: str) -> DataFrame:
    """Group and survivor of every line that has content."""
    return repeated_lines.group_lines(_documents(spark, root))


def page_main_text(spark: SparkSession, root: str) -> DataFrame:
    """Main text of every page and its length in characters."""
    checkpoint_root(spark)
    pages = page_text.extract_main_text(read_table(spark, root, "pages").select("page_id", "url", "html"))
    return pages.select("page_id", "url", F.col("main_text").alias("text"), F.length("main_text").cast("long").alias("n_chars"))


def source_mixture(spark: SparkSession, root: str) -> DataFrame:
    """Words that a mix of the corpus' own size takes from every document."""
    docs = _documents(spark, root).select("doc_id", "source", "text")
    ends = source_mix.queue_ends(docs, SOURCE_WEIGHTS).checkpoint()
    return source_mix.mix_counts(docs, ends).select(
        "doc_id", "mix.size", "source", "mix.source_size", "mix.target", (F.col("mix.size") * F.col("mix.copies")).alias("taken"))


def token_files(spark: SparkSession, root: str) -> DataFrame:
    """Token span and checksum of every document, read back from the files written for the corpus."""
    docs = _documents(spark, root).select("doc_id", "text")
    return token_frames.read_tokens(token_frames.write_tokens(docs, token_frames.new_token_folder(spark), tokenizer_path(), END_ID))


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """Quality score of every document from a model that never saw the held-out fold's labels."""
    features = quality_gam.with_features(_documents(spark, root)).checkpoint()
    labels = read_table(spark, root, "labels").where(~_held_out(HELD_OUT_QUALITY))
    scored = quality_gam.score_features(features, quality_gam.train(features, labels))
    return scored.select("doc_id", _held_out(HELD_OUT_QUALITY), "score",
                         (F.col("score") >= quality_gam.KEEP_SCORE).cast("int").alias("predicted"))


def embedding_groups(spark: SparkSession, root: str) -> DataFrame:
    """Links and component of every embedding."""
    return embedding_links.link_embeddings(read_table(spark, root, "embeddings"))


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate group of every document."""
    return near_duplicates.near_duplicate_groups(_documents(spark, root))


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Documents that quote benchmark items, with the share of each item they cover."""
    return decontamination.find_leaks(_documents(spark, root), read_table(spark, root, "benchmark"))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Language of every document from models that never saw the held-out fold."""
    docs = _documents(spark, root)
    labelled = docs.where(~_held_out(HELD_OUT_LANGUAGE)).select("doc_id", "text", "lang")
    models = language_id.train_language_models(labelled)
    limits = language_id.rejection_limits(labelled, models)
    return language_id.predict_language(docs.select("doc_id", _held_out(HELD_OUT_LANGUAGE), "text"), models, limits)


def passage_removal(spark: SparkSession, root: str) -> DataFrame:
    """What every document loses to passages that stand earlier in the corpus."""
    return repeated_passages.remove_repeated_passages(_documents(spark, root), keep_bytes=False)


def byte_pair_codes(spark: SparkSession, root: str) -> DataFrame:
    """Number and digest of every document's token ids, and the digest of the bytes they decode to."""
    ranks_file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    coded = byte_pairs.decode_ids(byte_pairs.encode_texts(_documents(spark, root), ranks_file), ranks_file)
    return coded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
                        F.sha2("decoded", 256).alias("decoded_sha256"))
