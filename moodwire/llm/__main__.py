"""Entry point for ``python -m moodwire.llm``, with one subcommand per training-data report."""

from moodwire.cli import main
from moodwire.llm import queries

COMMANDS = (
    queries.page_texts,
    queries.quality_verdicts,
    queries.license_scan,
    queries.near_duplicate_classes,
    queries.repeated_passages,
    queries.benchmark_leaks,
    queries.personal_data,
    queries.language_model_scores,
    queries.token_ids,
    queries.shard_layout,
)

if __name__ == "__main__":
    main(jobs=COMMANDS)
