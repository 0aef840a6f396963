"""Turn a dataset's documents into a clean, deduplicated and weighted training mixture."""

from pyspark.sql import DataFrame, SparkSession

from tallyard.llm import stages
from tallyard.llm.frames import staging
from tallyard.llm.queries import read_table
from tallyard.sources.scratch import Scratch

STAGES = [
    ("quality_classifier", stages.filter_quality),
    ("line_dedup", stages.deduplicate_lines),
    ("minhash_dedup", stages.deduplicate_documents),
    ("decontamination", stages.decontaminate),
    ("source_mixing", stages.mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to ``documents``, and return the mixture with each row's ``position``.

    Each stage's output is materialized as Parquet in the shared scratch directory and read by the
    next, so losing an executor never forces an earlier stage to be recomputed. Only the final
    table is retained after the call.
    """
    docs_df = source_df = read_table(spark, sf_dir, "documents")
    with Scratch(spark) as pipeline_scratch:
        for _, stage in STAGES:
            with staging(spark) as stage_scratch:
                stage_df = stage_scratch.keep(
                    stage_scratch.table(stage(spark, docs_df, sf_dir))
                )
            if docs_df is not source_df:
                pipeline_scratch.release(docs_df)
            docs_df = stage_df
        return pipeline_scratch.keep(docs_df)
