"""Run one corpus job and store its result: ``python -m larder.llm secret_report --data-dir ... --output-dir ...``."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence

from larder.llm import jobs
from larder.session import build_session

JOBS = (
    jobs.contamination_report,
    jobs.decontaminated_documents,
    jobs.distinct_documents,
    jobs.exact_copy_report,
    jobs.formatted_chats,
    jobs.language_report,
    jobs.mix_report,
    jobs.near_duplicate_report,
    jobs.packed_sequences,
    jobs.redacted_documents,
    jobs.secret_report,
    jobs.shard_report,
    jobs.toxicity_report,
)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="larder.llm",
        description="Run a corpus job and store its result as Parquet.",
    )
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for job in JOBS:
        subparser = subparsers.add_parser(
            job.__name__, help=inspect.getdoc(job), description=inspect.getdoc(job)
        )
        subparser.set_defaults(job=job)
        subparser.add_argument(
            "--data-dir", required=True, help="the folder with the input tables"
        )
        subparser.add_argument(
            "--output-dir", required=True, help="a new folder for the result"
        )
        if "tokenizer_dir" in inspect.signature(job).parameters:
            subparser.add_argument(
                "--tokenizer-dir",
                help="the folder with the vocabularies (default: $TOKENIZER_DIR)",
            )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    options = vars(build_parser().parse_args(argv))
    job = options.pop("job")
    output_dir = options.pop("output_dir")
    if "output_dir" in inspect.signature(job).parameters:
        job(build_session(), output_dir=output_dir, **options)
    else:
        job(build_session(), **options).write.parquet(output_dir)


if __name__ == "__main__":
    main()
