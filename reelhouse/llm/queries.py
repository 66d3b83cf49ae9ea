"""Queries that run the operators on a data directory, reporting long outputs as SHA-256 hashes."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.llm import (
    byte_repeats,
    credentials,
    decontamination,
    embeddings,
    infilling,
    mixing,
    passages,
    quality,
    repetition,
    simhash,
    toxicity,
    training,
)
from reelhouse.llm.frames import read

# Weights assigned round-robin to the sources, sorted by name.
SOURCE_WEIGHTS = (1, 2, 3)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages of at least 50 words that also occur in an earlier document."""
    deduplicated = passages.remove_repeated_passages(
        read(spark, data_dir, "documents"), min_words=50
    )
    normalized = F.trim(
        F.regexp_replace("kept", r"[\x09-\x0D][\x09-\x0D ]*| [\x09-\x0D ]+", " ")
    )
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", F.sha2(normalized, 256).alias("kept_sha256")
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality, holding out a quarter of the documents from training."""
    docs = read(spark, data_dir, "documents")
    held_out = training.in_fold(4, 2)
    model = quality.train_quality_model(
        docs, read(spark, data_dir, "labels").where(~held_out)
    )
    return _build_predictions(
        docs, held_out, quality.quality_score("text", model), threshold=0.7
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group."""
    docs = read(spark, data_dir, "documents")
    groups = simhash.find_near_duplicates(docs, shingle_words=4, max_distance=4)
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove substrings of at least 50 bytes that also occur in an earlier document."""
    deduplicated = byte_repeats.remove_repeated_bytes(
        read(spark, data_dir, "documents"), min_bytes=50
    )
    return deduplicated.select(
        "doc_id",
        "n_bytes",
        "n_removed",
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's overlap with the benchmark and the items it matches."""
    docs, benchmark = (
        read(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return decontamination.find_contamination(docs, benchmark, window_words=10).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's near-duplicate count and group."""
    return embeddings.find_near_duplicate_vectors(
        read(spark, data_dir, "embeddings"), threshold=0.9
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, holding out a fifth of the documents from training."""
    docs = read(spark, data_dir, "documents")
    held_out = training.in_fold(5, 0)
    model = toxicity.train_toxicity_model(
        docs, read(spark, data_dir, "labels").where(~held_out)
    )
    return _build_predictions(
        docs, held_out, toxicity.toxicity_score("text", model), threshold=0.5
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled from each document for a corpus-sized data mix."""
    docs = read(spark, data_dir, "documents")
    plan = mixing.plan_mix(
        docs, mixing.assign_cyclic_weights(docs, SOURCE_WEIGHTS), max_repeats=3
    )
    sampled_words = (F.col("copies") * F.col("size")).alias("taken")
    return plan.select(
        "doc_id", "size", "source_size", "target", sampled_words, "copies"
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's credentials as ``kind:start:end``.

    The span of an assignment starts at the variable name.
    """
    scanned = credentials.scan_for_secrets(
        read(spark, data_dir, "documents"), whole_matches=True
    )

    def filter_findings(*kinds: str) -> Column:
        return F.filter("findings", lambda finding: finding["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        formatted = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(formatted, ",")

    return scanned.select(
        "doc_id",
        *(
            F.size(filter_findings(k)).cast("long").alias(f"n_{k}")
            for k in credentials.BASE_RULE_NAMES
        ),
        F.sha2(format_spans(filter_findings(*credentials.BASE_RULE_NAMES)), 256).alias(
            "base_sha256"
        ),
        format_spans(F.col("findings")).alias("spans"),
    )


def repetition_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's repetition metrics and whether it passes the default rules."""
    return repetition.evaluate_repetition(read(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        F.col("dup_5gram_words").alias("n_repeat_words"),
        "base_failed",
        "kept",
    )


def infilling_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each document to a fill-in-the-middle example, then restore the text from it."""
    examples = infilling.fill_in_middle(read(spark, data_dir, "documents"))
    return examples.select(
        "doc_id",
        F.col("n_units").alias("n"),
        "form",
        "prefix_chars",
        "middle_chars",
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2(infilling.restore_text(F.col("output"), F.col("form")), 256).alias(
            "restored_sha256"
        ),
    )


def _build_predictions(
    docs: DataFrame, held_out: Column, score: Column, threshold: float
) -> DataFrame:
    scored = docs.select("doc_id", held_out.alias("held_out"), score.alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
