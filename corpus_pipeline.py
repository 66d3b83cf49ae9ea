"""Five-stage pipeline that turns raw documents into a training data mix.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the data directory containing the
``labels`` and ``benchmark`` tables. All stages preserve the columns of ``docs``, including extra
ones, and the last stage adds ``copy``. Null text is treated as empty, empty input produces empty
output, and null or duplicate ids are handled as documented by each operator. Text is never
truncated, so a task can need up to about ten times a document's size in memory.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.llm import credentials, decontamination, mixing, quality, simhash
from reelhouse.llm.frames import read, store
from reelhouse.llm.queries import SOURCE_WEIGHTS
from reelhouse.sinks.scratch import discard


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects.

    The model is trained on the labelled documents in ``sf_dir``, so it is independent of ``docs``.
    """
    training_docs, labels = (
        read(spark, sf_dir, name) for name in ("documents", "labels")
    )
    return quality.drop_low_quality(
        docs, quality.train_quality_model(training_docs, labels), 0.7
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact duplicates, near duplicates and repeated rows, keeping the first per group."""
    return simhash.drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a word 10-gram from a benchmark item, or the entire item."""
    return decontamination.drop_contaminated(docs, read(spark, sf_dir, "benchmark"), 10)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials and adjust ``n_chars`` by the change in text length."""
    nested_df = docs.select("text", F.struct("*").alias("row"))
    redacted_df = credentials.redact_secrets(nested_df)
    row = F.col("row").withField("text", F.col("text"))
    if "n_chars" in docs.columns:
        length_delta = F.coalesce(F.length("text") - F.length("row.text"), F.lit(0))
        row = row.withField("n_chars", F.col("row.n_chars") + length_delta)
    return redacted_df.select(row.alias("row")).select("row.*")


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample by source weight to the input word count, with at most three copies per document."""
    return mixing.mix(
        docs, mixing.assign_cyclic_weights(docs, SOURCE_WEIGHTS), max_repeats=3
    )


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("simhash_near_dedup", keep_one_of_each_group),
    ("benchmark_decontamination", keep_uncontaminated),
    ("secret_scan", mask_secrets),
    ("source_mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each result as Parquet.

    A stage's intermediate files are released once the next stage has been written.
    """
    docs = read(spark, sf_dir, "documents")
    for stage_index, (_, stage) in enumerate(STAGES):
        previous_docs = docs
        docs = store(stage(spark, docs, sf_dir))
        if stage_index:
            discard(previous_docs)
    return docs
