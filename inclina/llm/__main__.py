"""CLI for corpus jobs: ``python -m inclina.llm JOB INPUT OUTPUT [options]``."""

from __future__ import annotations

from collections.abc import Sequence

from inclina import cli, llm
from inclina.llm import jobs

JOBS = (
    jobs.top_vectors,
    jobs.language_model_scores,
    jobs.licence_report,
    jobs.near_duplicates,
    jobs.surrogate_texts,
    jobs.formatted_conversations,
    jobs.archived_pages,
    jobs.identified_languages,
    jobs.benchmark_contamination,
    jobs.token_digests,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run the selected job and write its result."""
    cli.run(cli.build_parser(llm, JOBS).parse_args(argv))


if __name__ == "__main__":
    main()
