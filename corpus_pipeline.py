"""From raw documents to a training mix, in stages.

Each stage takes the documents that the one before it kept and returns those it
keeps, with the columns of ``documents``; the last one returns the drawn
documents, each as often as it was drawn.  Between stages the documents are
written to the shared folder and read again, so a lost executor costs at most
one stage's tasks.

Rows are never dropped for a null: a null text is an empty one.  Rows that
repeat an id are one document to every stage and stay or go together; rows
without an id are never taken for copies.  Extra columns are carried along.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewatch.llm.components import stored
from tidewatch.llm.decontamination import without_benchmark_texts
from tidewatch.llm.mixing import mix
from tidewatch.llm.ngram_join import near_duplicate_groups
from tidewatch.llm.personal_data import mask_personal_data
from tidewatch.llm.quality import KEEP_FROM, score_quality, train_quality_model
from tidewatch.sources.tables import table_path


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects as poor or toxic."""
    model = train_quality_model(docs, spark.read.parquet(table_path(sf_dir, "labels")))
    rows = docs.select("text", "lang", "source", F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"))
    return score_quality(rows, model).where(F.col("quality_score") >= KEEP_FROM).select("row.*")


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of each group of near-duplicates keep the document with the smallest id."""
    copies = near_duplicate_groups(docs).where("doc_id <> component_id").select(F.col("doc_id").alias("_copy")).distinct()
    return docs.join(copies, docs["doc_id"] == copies["_copy"], "left_anti")


def drop_benchmark_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that repeat a benchmark item."""
    return without_benchmark_texts(docs, spark.read.parquet(table_path(sf_dir, "benchmark")))


def mask_personal(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data in the texts by its kind, and count the characters anew."""
    masked = mask_personal_data(docs)
    if "n_chars" not in docs.columns:
        return masked
    return masked.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))


def draw_mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Draw the documents whose tokens meet the target shares of sources, languages and text forms."""
    return mix(docs)


STAGES = [
    ("quality classifier", keep_good_quality),
    ("near-duplicate join", keep_one_of_each_group),
    ("benchmark decontamination", drop_benchmark_texts),
    ("personal data", mask_personal),
    ("source mix", draw_mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of a folder."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), "pipeline-stage")
    return docs
