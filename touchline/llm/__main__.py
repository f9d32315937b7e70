"""Command-line entry point: ``python -m touchline.llm JOB DATA_DIR [options]``."""

from collections.abc import Sequence

from touchline import cli
from touchline.llm import jobs

JOBS = (
    jobs.quality_scores,
    jobs.url_verdicts,
    jobs.secret_findings,
    jobs.deduplicated_texts,
    jobs.simhash_groups,
    jobs.embedding_groups,
    jobs.best_matches,
    jobs.source_mixture,
    jobs.token_digests,
    jobs.shard_manifest,
)


def main(argv: Sequence[str] | None = None) -> None:
    cli.main(argv, {job.__name__: job for job in JOBS}, "touchline.llm")


if __name__ == "__main__":
    main()
