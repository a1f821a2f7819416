"""Command-line interface for the corpus jobs: ``python -m cohortloom.llm JOB CORPUS``."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Sequence

from cohortloom.llm import jobs
from cohortloom.session import create_session

JOBS = (
    jobs.deduplicate_substrings,
    jobs.deduplicate_lines,
    jobs.group_near_duplicates,
    jobs.group_similar_documents,
    jobs.group_spellings,
    jobs.find_contamination,
    jobs.score_quality,
    jobs.pseudonymise_documents,
    jobs.mix_to_curriculum,
    jobs.encode_tokens,
    jobs.archive_pages,
    jobs.verify_documents,
    jobs.search_embeddings,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job, and write or preview its result."""
    parser = argparse.ArgumentParser(
        "cohortloom.llm", description="Prepare a training corpus."
    )
    subparsers = parser.add_subparsers(title="jobs", metavar="job", required=True)
    for job in JOBS:
        subparser = subparsers.add_parser(job.__name__, help=inspect.getdoc(job))
        subparser.add_argument("data_dir", help="the folder of the corpus's tables")
        subparser.add_argument(
            "--output", help="a new folder for the result, else it is previewed"
        )
        if "folder" in inspect.signature(job).parameters:
            subparser.add_argument(
                "--folder", help="a new folder for the files that the job writes"
            )
        subparser.set_defaults(job=job)
    options = vars(parser.parse_args(argv))
    job = options.pop("job")
    output = options.pop("output")

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("cohortloom").setLevel(logging.INFO)
    result = job(create_session(), **options)
    if output:
        result.write.parquet(output)
    else:
        result.show(truncate=40)


if __name__ == "__main__":
    main()
