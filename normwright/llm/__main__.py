"""Command-line entry point for the corpus jobs, used by `python -m normwright.llm` and `spark-submit`."""

import sys
from functools import partial

from normwright.commands import JobCli, run_command
from normwright.llm import jobs

JOBS = {
    "archive-pages": jobs.archive_pages,
    "read-captures": jobs.read_captures,
    "extract-text": jobs.extract_text,
    "remove-frequent-lines": jobs.remove_frequent_lines,
    "drop-toxic": jobs.drop_toxic,
    "drop-near-duplicates": jobs.drop_near_duplicates,
    "remove-repeated-passages": jobs.remove_repeated_passages,
    "drop-contaminated": jobs.drop_contaminated,
    "scan-licenses": jobs.scan_licenses,
    "redact-personal-data": jobs.redact_personal_data,
    "tokenize": jobs.tokenize,
}


def main(argv: list[str] | None = None) -> int:
    """Run one command and return its exit status, which is 2 for invalid input."""
    cli = JobCli("normwright.llm", "Prepare text corpora for language-model training.")
    for name, job in JOBS.items():
        cli.add(name, job)
    name, options = cli.parse(argv)
    return run_command(name, partial(JOBS[name], **options))


if __name__ == "__main__":
    sys.exit(main())
