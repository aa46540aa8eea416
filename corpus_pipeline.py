"""From raw documents to tokenised training data, one stage after another.

Run it with ``corpus_pipeline.run(spark, folder)``.  Every stage reads what the one
before kept and writes it as Parquet under the cluster's shared checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hearth.llm import decontamination, near_duplicates, quality_gam, source_mix, token_frames
from hearth.llm.queries import END_ID, SOURCE_WEIGHTS, tokenizer_path
from hearth.session import new_work_dir
from hearth.sources.tables import read_table


def keep_good_quality(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that the quality model, fitted on ``labels``, rejects."""
    labels = read_table(spark, root, "labels")
    features = quality_gam.with_features(quality_gam.training_documents(docs, labels))
    return quality_gam.keep_quality(docs, quality_gam.train(features, labels))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each near-duplicate group."""
    return near_duplicates.drop_near_duplicates(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that quote items of ``benchmark``."""
    return decontamination.drop_leaks(docs, read_table(spark, root, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Take every source by its weight; a document may come up to three times."""
    return source_mix.mix_documents(docs, SOURCE_WEIGHTS)


def write_token_files(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Write token files and return each document's span in them."""
    return token_frames.read_tokens(token_frames.write_tokens(docs, token_frames.new_token_folder(spark), tokenizer_path(), END_ID))


STAGES = [
    ("quality", keep_good_quality),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("source_mix", mix_sources),
    ("token_files", write_token_files),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to ``documents`` and return the last one's result."""
    docs, folder = read_table(spark, root, "documents"), new_work_dir(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, root).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
