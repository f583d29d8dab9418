"""Build a training data mix from raw documents.

Run with `spark-submit corpus_pipeline.py DATA_DIR OUTPUT_DIR`. The data directory must contain
the `documents`, `labels` and `benchmark` tables.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from viewrank.llm import stages
from viewrank.llm.corpus import read_corpus_table
from viewrank.session import build_session
from viewrank.sources.scratch import materialize, release

STAGES = [
    ("toxicity", stages.remove_toxic),
    ("simhash_dedup", stages.remove_near_duplicates),
    ("substring_dedup", stages.remove_repeated_passages),
    ("decontamination", stages.remove_benchmark_leaks),
    ("temperature_mix", stages.mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all pipeline stages on the documents in a data directory.

    Each stage's output is materialized as Parquet in shared storage and read by the next stage, so
    losing an executor only recomputes part of one stage. The result has one row per document per
    epoch in which it is sampled, and should be consumed in `position` order.
    """
    docs = read_corpus_table(spark, sf_dir, "documents")
    for stage_index, (_, stage) in enumerate(STAGES):
        previous_docs = docs
        docs = materialize(stage(spark, docs, sf_dir))
        if stage_index:
            release(previous_docs)
    return docs


def main() -> None:
    """Run the pipeline and write the training mix as Parquet."""
    parser = argparse.ArgumentParser(
        description="From raw documents to a training mix."
    )
    parser.add_argument("data_dir", help="folder of the input tables")
    parser.add_argument("output_dir", help="new Parquet folder for the mix")
    args = parser.parse_args()
    run(build_session(), args.data_dir).orderBy("position").write.parquet(
        args.output_dir
    )


if __name__ == "__main__":
    main()
