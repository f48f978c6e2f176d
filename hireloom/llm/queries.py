"""Query entry points that run each operator with production parameters, given a SparkSession and a data directory."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hireloom.llm.class_lm import fit_class_model, score_texts
from hireloom.llm.documents import join_stored, lower_ascii
from hireloom.llm.exact_dedup import find_duplicates
from hireloom.llm.html_text import extract_main_text
from hireloom.llm.language_id import fit_language_model, identify_languages
from hireloom.llm.mixing import MixtureConfig, mix_sources
from hireloom.llm.near_dedup import find_near_duplicates
from hireloom.llm.packing import pack_documents
from hireloom.llm.quality import fit_quality_model, evaluate_quality
from hireloom.llm.tokens import TokenEncoder, token_count
from hireloom.llm.toxicity import fit_toxicity_model, score_toxicity
from hireloom.session import materialize

# Sources in each curated domain. Any other source defaults to "web".
DOMAINS = {
    "news": ("src10", "src11", "src12", "src13"),
    "books": ("src14", "src15", "src16"),
    "science": ("src17", "src18", "src19"),
}
TARGET_WEIGHTS = {
    "domain": {"web": 50, "news": 20, "books": 20, "science": 10},
    "lang": {"en": 50, "de": 20, "fr": 15, "es": 15},
    "source": {"src0": 2},
}


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each document, return the ID retained by exact deduplication and the SHA-256 of its normalised text."""
    text_hash = F.sha2(lower_ascii(F.coalesce("text", F.lit(""))), 256)
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id", "text", text_hash.alias("text_sha256")
    )
    return find_duplicates(docs).select(
        "doc_id", "keep_id", "group_size", "kept", "text_sha256"
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and whether the document is retained."""
    return find_near_duplicates(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a class-based trigram model, holding out 20% of documents from training."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    held_out = _in_fold(1, of=5)
    model = fit_class_model(docs.where(~held_out))
    train_tokens = F.lit(model.train_tokens).cast("bigint").alias("train_tokens")
    return score_texts(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
        "perplexity",
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    return extract_main_text(read_table(spark, data_dir, "pages")).select(
        "page_id", "url", "text", "n_chars"
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out 25% of documents from training."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _in_fold(2, of=4)
    predictions = identify_languages(
        docs.select("doc_id", "text"), fit_language_model(docs.where(~held_out))
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def toxicity_scores(
    spark: SparkSession, data_dir: str, threshold: float = 0.3
) -> DataFrame:
    """Predict each document's toxicity probability, holding out 25% of labels from training."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    held_out = _in_fold(2, of=4)
    model = fit_toxicity_model(
        docs, read_table(spark, data_dir, "labels").where(~held_out)
    )
    predicted = (F.col("score") >= threshold).cast("int").alias("predicted")
    return score_toxicity(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", predicted
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 1,024-token sequences and return each chunk's position and token ID checksum."""
    chunks = pack_documents(read_table(spark, data_dir, "documents"), TokenEncoder())
    checksum = F.crc32("ids").alias("ids_crc32")
    return chunks.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample documents to the target weights, preserving corpus size and using at most two epochs."""
    docs = read_table(spark, data_dir, "documents")
    doc_sizes = docs.select(
        "doc_id",
        domain(),
        "lang",
        "source",
        token_count(TokenEncoder()).alias("n_tokens"),
    )
    config = MixtureConfig(TARGET_WEIGHTS, max_epochs=2)
    return mix_sources(
        materialize(doc_sizes),
        config,
        F.col("n_tokens"),
        identity=("doc_id", "n_tokens"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text statistics, log-likelihood ratio against high-quality texts and ``kept`` flag."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    positives = (
        read_table(spark, data_dir, "labels")
        .where("quality = 1")
        .select("doc_id", F.lit(True).alias("good"))
    )
    labelled_docs = join_stored(
        docs, materialize(positives.distinct()), ["doc_id"], "left", "text"
    )
    model = fit_quality_model(labelled_docs, trusted=F.col("good"))
    return evaluate_quality(docs, model).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "log_ratio",
    )


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def domain() -> Column:
    """Map a document's ``source`` to its ``domain``."""
    domain_cases = [
        F.when(F.col("source").isin(*sources), name)
        for name, sources in DOMAINS.items()
    ]
    return F.coalesce(*domain_cases, F.lit("web")).alias("domain")


def _in_fold(fold: int, of: int) -> Column:
    """Return whether ``doc_id`` hashes to ``fold``, given ``of`` folds in total. Null IDs match no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % of).eqNullSafe(fold)
