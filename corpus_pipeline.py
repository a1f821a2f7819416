"""From a raw corpus to token files in training order.

    spark-submit --py-files cohortloom.zip corpus_pipeline.py corpus/ tokens/

Each stage takes a session, the previous stage's output, and the corpus directory. Its result is
materialised as Parquet on shared storage, so stages are never recomputed and losing an executor
only reruns its active tasks. Every stage except the last preserves its input columns. Texts are
never truncated, and empty input produces empty output.

Null text is treated as an empty string: it is scored, is deduplicated with all other empty texts,
never matches the benchmark and is never sampled during mixing. The second stage removes duplicate
rows. The first stage keeps all rows if there are no labels, as does the third without a benchmark.
"""

from __future__ import annotations

import argparse
import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from cohortloom.llm import jobs
from cohortloom.llm.decontamination import drop_contaminated
from cohortloom.llm.mixing import mix_sources, assign_round_robin_schedules
from cohortloom.llm.quality import drop_low_quality
from cohortloom.llm.simhash import drop_near_duplicates
from cohortloom.session import create_session
from cohortloom.sources.locations import materialise_with_cleanup

log = logging.getLogger("cohortloom.llm.pipeline")


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a quality classifier on the corpus labels and drop documents that score below 0.3."""
    return drop_low_quality(
        docs, jobs.train_quality_classifier(spark, sf_dir), threshold=0.3
    )


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the earliest document in each near-duplicate group. All empty texts form one group."""
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a word 10-gram from a benchmark item, or an entire shorter item."""
    return drop_contaminated(
        docs, jobs.read_table(spark, sf_dir, "benchmark"), window=10
    )


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document up to three times per the curriculum, and sort into training order."""
    return mix_sources(
        docs,
        assign_round_robin_schedules(docs, jobs.CURRICULUM),
        budget=1.0,
        max_repeats=3,
    )


def tokenise(
    spark: SparkSession, docs: DataFrame, sf_dir: str, folder: str | None = None
) -> DataFrame:
    """Write token files in stored row order and return a summary of their contents."""
    return jobs.write_and_summarise_tokens(docs, folder, order="stored")


STAGES = [
    ("quality_classifier", filter_quality),
    ("simhash_near_dedup", deduplicate),
    ("benchmark_decontamination", decontaminate),
    ("source_mixing", mix),
    ("token_output", tokenise),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return a summary of the token files.

    The token files are kept only if ``output_dir`` names a new or empty directory. Each stage's row
    count is logged, and its table is released as soon as the next one is written.
    """

    def run_stages(n_stages: int) -> DataFrame:
        if not n_stages:
            return jobs.read_table(spark, sf_dir, "documents")
        name, stage = STAGES[n_stages - 1]
        if stage is tokenise:
            stage = partial(stage, folder=output_dir)
        output_df = materialise_with_cleanup(
            spark, lambda: stage(spark, run_stages(n_stages - 1), sf_dir)
        )
        if log.isEnabledFor(logging.INFO):
            log.info("%s leaves %d rows", name, output_df.count())
        return output_df

    return run_stages(len(STAGES))


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("corpus", help="the folder of documents, labels and benchmark")
    parser.add_argument("tokens", help="a new folder for the token files")
    arguments = parser.parse_args()
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("cohortloom").setLevel(logging.INFO)
    run(create_session(), arguments.corpus, arguments.tokens).show()
