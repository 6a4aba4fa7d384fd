"""Run one of the corpus jobs on a data directory: ``python -m tiffin.llm --help``."""

import argparse
from collections.abc import Sequence

from tiffin.llm import queries
from tiffin.session import build_session
from tiffin.sources.scratch import scratch_scope

JOBS = {
    job.__name__: job
    for job in (
        queries.token_store,
        queries.warc_archive,
        queries.license_scan,
        queries.embedding_dedup,
        queries.sequence_packing,
        queries.minhash_dedup,
        queries.toxicity_scores,
        queries.source_mixing,
        queries.exact_top_k,
        queries.language_id,
    )
}


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="tiffin.llm", description=queries.__doc__)
    parser.add_argument("job", choices=JOBS)
    parser.add_argument("--data", required=True, help="the folder of tables")
    parser.add_argument(
        "--output", required=True, help="a new Parquet folder for the result"
    )
    args = parser.parse_args(argv)
    with scratch_scope():
        JOBS[args.job](build_session(f"tiffin {args.job}"), args.data).write.parquet(
            args.output
        )


if __name__ == "__main__":
    main()
