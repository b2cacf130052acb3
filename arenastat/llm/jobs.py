"""Entry points: each takes ``(spark, folder)``, a session and a folder with
the corpus tables, and returns the job's result as a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arenastat.llm import (
    benchmark_leaks,
    near_duplicates,
    quality_rules,
    repeated_passages,
    secret_scan,
    source_mix,
    token_counts,
    toxicity,
    whitening,
)
from arenastat.llm import token_files as token_file_format
from arenastat.llm.encoding import tokenizer_path
from arenastat.llm.storage import scratch_path
from arenastat.session import ship_package
from arenastat.sources.tables import read_table


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Quality counts and verdict of every document."""
    ship_package(spark)
    documents = read_table(spark, folder, "documents")
    model = quality_rules.fit(documents, read_table(spark, folder, "labels"))
    return quality_rules.judge(documents, model, ["doc_id"]).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        "quality")


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The toxicity of every document.  A fifth of all ids is held out: their
    labels never reach the fit, so they measure the scores."""
    ship_package(spark)
    documents = read_table(spark, folder, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    model = toxicity.fit(documents, read_table(spark, folder, "labels"), ~held_out)
    return toxicity.score(documents, model, ["doc_id"]).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write the corpus as token files, then list the documents in them."""
    return written_tokens(read_table(spark, folder, "documents"))


def written_tokens(documents: DataFrame) -> DataFrame:
    """Write token files to a new shared folder and read them back."""
    spark = documents.sparkSession
    ship_package(spark)
    path = scratch_path(spark, "tokens")
    token_file_format.write(documents, path, tokenizer_path("word_bpe_49k.json"))
    return token_file_format.read(spark, path)


def secrets(spark: SparkSession, folder: str) -> DataFrame:
    """The secrets in every document, by place."""
    documents = read_table(spark, folder, "documents")
    found = secret_scan.scan(documents, secret_scan.train(documents))
    count = lambda kind: F.size(F.filter("base", lambda s: s["kind"] == secret_scan.KINDS.index(kind))).cast("long")
    return found.select("doc_id", *(count(k).alias(f"n_{k}") for k in ("assign", "access", "hex")),
                        F.sha2(secret_scan.listed("base"), 256).alias("base_sha256"),
                        secret_scan.listed("spans").alias("spans"))


def source_mix_rates(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document the mix of sources takes."""
    ship_package(spark)
    return source_mix.mix(read_table(spark, folder, "documents")).select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The group of copies and near copies that each document belongs to."""
    ship_package(spark)
    return near_duplicates.groups(read_table(spark, folder, "documents"))


def benchmark_leaks_found(spark: SparkSession, folder: str) -> DataFrame:
    """The documents that hold benchmark items, with the items."""
    ship_package(spark)
    return benchmark_leaks.leaks(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def repeated_passages_removed(spark: SparkSession, folder: str) -> DataFrame:
    """What stays of each document without passages that the corpus repeats."""
    ship_package(spark)
    return repeated_passages.remove_repeats(read_table(spark, folder, "documents"))


def masked_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts of every document before and after its personal data is masked."""
    ship_package(spark)
    edited = token_counts.personal_data(read_table(spark, folder, "documents"))
    return token_counts.recount(edited, tokenizer_path("word_bpe_49k.json"))


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding along its four strongest components, at variance 1."""
    ship_package(spark)
    return whitening.whiten(read_table(spark, folder, "embeddings"))
