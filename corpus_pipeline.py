"""Build token shards from raw documents: clean, deduplicate, decontaminate, mix and encode.

Each stage takes the Spark session, the previous stage's output and the input table directory. All stages except
the last return the ``documents`` columns and drop any others. Every stage handles nulls in any column, duplicate
rows and empty input as documented by its operator, and never truncates text. To train on the shards, read them
with ``token_shards.read_in_training_order``.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from pixelmill import cli, workspace
from pixelmill.llm import (
    decontamination,
    jobs,
    mixing,
    quality,
    simhash,
    token_counts,
    token_shards,
)
from pixelmill.llm.corpus import DOCUMENT_COLUMNS, load
from pixelmill.plans.inputs import create_output_folder


def clean(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove low-quality lines and drop documents that are null, short, repetitive or lose too much text."""
    filtered_df = quality.drop_low_quality(docs.select(*DOCUMENT_COLUMNS))
    return filtered_df.withColumn("n_chars", length("text").cast("bigint"))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the lowest ID in each near-duplicate group. Null and empty texts form a single group."""
    return simhash.drop_near_duplicates(docs.select(*DOCUMENT_COLUMNS))


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item. Null and empty texts are kept."""
    return decontamination.drop_contaminated(
        docs.select(*DOCUMENT_COLUMNS), load(spark, sf_dir, "benchmark")
    )


def mix(
    spark: SparkSession, docs: DataFrame, sf_dir: str, exact_tokens: bool = False
) -> DataFrame:
    """Downsample and upsample documents to the target weights. A document used in two epochs yields two rows.

    The weights apply to word counts or, with ``exact_tokens``, to the number of tokens the final stage writes.
    """
    n_tokens = token_counts.token_count(spark) if exact_tokens else None
    return mixing.Mixture(
        docs.select(*DOCUMENT_COLUMNS), jobs.RECIPE, n_tokens
    ).documents()


def encode(
    spark: SparkSession, docs: DataFrame, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Write token IDs to shards and return each row's shard position and checksum."""
    return token_shards.write_and_read_back(
        docs, f"{create_output_folder(spark, output)}/tokens"
    )


STAGES = [
    ("quality_rules", clean),
    ("simhash_near_dedup", deduplicate),
    ("benchmark_decontamination", decontaminate),
    ("source_mixing", mix),
    ("token_id_output", encode),
]


def run(
    spark: SparkSession,
    sf_dir: str,
    output: str | None = None,
    exact_tokens: bool = False,
) -> DataFrame:
    """Run all stages on ``documents`` and write the shards under ``output`` (default: the shared directory).

    Intermediate results are staged as Parquet for the next stage and deleted when the run ends.
    ``exact_tokens`` weights the mixture by token count instead of word count, which requires an extra pass.
    """
    *filter_stages, (_, final_stage) = STAGES
    docs = load(spark, sf_dir, "documents")
    stage_options = {mix: {"exact_tokens": exact_tokens}}
    with workspace.staging(spark):
        for _, stage in filter_stages:
            docs = workspace.stage(
                stage(spark, docs, sf_dir, **stage_options.get(stage, {}))
            )
        return final_stage(spark, docs, sf_dir, output)


if __name__ == "__main__":
    cli.main(offered={"run": run})
