"""Runs one corpus job over a folder of Parquet tables and writes its result as Parquet."""

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import SparkSession

from feedwright.llm import jobs
from feedwright.session import build_session

JOBS = {
    "count-tokens": jobs.count_document_tokens,
    "extract-articles": jobs.extract_articles,
    "judge-quality": jobs.judge_document_quality,
    "pack": jobs.pack_documents,
    "sequences": jobs.build_sequences,
    "near-duplicates": jobs.find_near_duplicates,
    "round-trip": jobs.digest_round_trips,
    "exact-duplicates": jobs.find_exact_duplicates,
    "licenses": jobs.report_licenses,
    "toxicity": jobs.score_documents_for_toxicity,
    "filter-urls": jobs.filter_page_urls,
}
_OPTIONS = {
    "tokenizer_dir": "folder of tokenizer files; by default the one that TOKENIZER_DIR names",
    "index_dir": "folder of the digest index to which the documents are added; by default a new one",
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="python -m feedwright.llm", description=__doc__
    )
    subparsers = parser.add_subparsers(dest="job", required=True)
    for name, job in JOBS.items():
        subparser = subparsers.add_parser(name, help=inspect.getdoc(job))
        subparser.add_argument(
            "--data-dir", required=True, help="folder of the corpus's Parquet tables"
        )
        subparser.add_argument("--out", required=True, help="new folder for the result")
        for option in _OPTIONS.keys() & inspect.signature(job).parameters:
            subparser.add_argument(
                f"--{option.replace('_', '-')}", help=_OPTIONS[option]
            )
    options = vars(parser.parse_args(argv))
    name = options.pop("job")
    out_dir = options.pop("out")
    JOBS[name](spark or build_session(name), **options).write.parquet(out_dir)


if __name__ == "__main__":
    main()
