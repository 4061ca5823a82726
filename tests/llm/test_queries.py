"""Tests for reports on full tables against their SQL definitions and brute-force references."""

import re

import pyarrow.parquet as pq

from moodwire.llm import queries
from tests.compare import parametrize_reports
from tests.llm.support import assert_columns_match_definition

DEFINITIONS = {
    queries.license_scan: "license_family_places",
    queries.near_duplicate_classes: "near_duplicate_classes",
    queries.quality_verdicts: "quality_figures",
    queries.repeated_passages: "repeated_passages",
    queries.language_model_scores: "language_model_scores",
}


def read(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


@parametrize_reports(*DEFINITIONS, on=["medium"])
def test_report_matches_sql_definition(result, report, data_dir):
    assert_columns_match_definition(result, DEFINITIONS[report], data_dir)


@parametrize_reports(queries.quality_verdicts, on=["medium"])
def test_quality_verdicts_meet_recall_and_accuracy_thresholds(result, data_dir):
    predictions = {
        row["doc_id"]: row["kept"]
        for row in result.to_pylist()
        if not row["base_failed"]
    }
    labels = [row for row in read(data_dir, "labels") if row["doc_id"] in predictions]
    predictions_for_positives = [
        predictions[row["doc_id"]] for row in labels if row["quality"]
    ]
    assert sum(predictions_for_positives) >= 0.98 * len(predictions_for_positives)
    assert sum(
        predictions[row["doc_id"]] == row["quality"] for row in labels
    ) >= 0.93 * len(labels)


@parametrize_reports(queries.benchmark_leaks, on=["medium"])
def test_flags_exactly_the_documents_containing_benchmark_items(result, data_dir):
    def normalize_text(row: dict) -> str:
        return " ".join(re.findall(r"\w+", row["text"].casefold()))

    items = [normalize_text(row) for row in read(data_dir, "benchmark")]
    texts = {row["doc_id"]: normalize_text(row) for row in read(data_dir, "documents")}
    contaminated_ids = {
        doc_id for doc_id, text in texts.items() if any(item in text for item in items)
    }
    assert contaminated_ids
    assert {
        row["doc_id"] for row in result.to_pylist() if row["contaminated"]
    } == contaminated_ids


@parametrize_reports(queries.language_model_scores, on=["medium"])
def test_language_model_outperforms_unigram_baseline_on_held_out_text(result):
    held_out = [row for row in result.to_pylist() if row["held_out"]]
    assert sum(row["score"] for row in held_out) > sum(
        row["base_score"] for row in held_out
    )
