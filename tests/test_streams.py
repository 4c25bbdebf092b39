"""Streaming output matches the batch result regardless of micro-batch boundaries or restarts."""

import numpy as np
import pandas as pd
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from lumenfold.plans.prediction_store import PredictionStore
from lumenfold.queries import ensembles_sql, ingestion_sql, updates_sql
from lumenfold.sources.tables import read_table, read_table_stream
from lumenfold.streaming.ingest import ingest_files, ingest_lines, read_load_report
from lumenfold.streaming.leaderboard import read_leaderboard, start_leaderboard_stream
from tests.helpers import assert_same_rows, run_sql, to_sorted_pandas

READING_KEY = ["place_id", "obs_year"]


def stream_in_three_batches(spark, data_dir, name, staging_dir, whole=None):
    """Stream a table in three micro-batches, keeping rows with equal column ``whole`` together."""
    table = pq.read_table(f"{data_dir}/{name}.parquet")
    random_ids = np.random.default_rng(0).integers(3, size=len(table))
    batch_ids = random_ids if whole is None else table[whole].to_numpy() % 3
    (staging_dir / f"{name}.parquet").mkdir()
    for batch_id in range(3):
        batch = pc.filter(table, batch_ids == batch_id)
        pq.write_table(batch, staging_dir / f"{name}.parquet" / f"{batch_id}.parquet")
    return read_table_stream(spark, str(staging_dir), name, maxFilesPerTrigger="1")


def run_and_replay_last_batch(start_query, output_dir):
    """Run a stream, then delete its last commit and restart it to simulate a pre-commit failure."""
    start_query().awaitTermination()
    commits_dir = output_dir / "_progress" / "commits"
    last_batch_id = max(
        int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
    )
    assert last_batch_id > 0
    (commits_dir / str(last_batch_id)).unlink()
    (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)
    restarted_query = start_query()
    restarted_query.awaitTermination()
    assert restarted_query.recentProgress[0].batchId == last_batch_id


def test_lines_are_ingested_exactly_once(spark, awkward_dir, tmp_path):
    lines = stream_in_three_batches(
        spark, awkward_dir, "light_csv_lines", tmp_path, whole="file_id"
    )
    output_dir = tmp_path / "out"
    run_and_replay_last_batch(lambda: ingest_lines(lines, str(output_dir)), output_dir)
    report = read_load_report(spark, str(output_dir))
    assert_same_rows(report, run_sql(updates_sql.FILE_LOAD_REPORT, awkward_dir))
    for name, query in (
        ("readings", ingestion_sql.TYPED_CSV_ROWS),
        ("quarantine", ingestion_sql.REJECTED_CSV_LINES),
    ):
        expected = spark.createDataFrame(run_sql(query, awkward_dir))
        actual = spark.read.schema(expected.schema).parquet(f"{output_dir}/{name}")
        assert_same_rows(actual.select(expected.columns), expected)


def test_csv_files_are_numbered_in_arrival_order(spark, tmp_path):
    input_dir = tmp_path / "inbox"
    output_dir = tmp_path / "out"
    (input_dir / "train.csv").mkdir(parents=True)

    def start_query():
        return ingest_files(spark, str(input_dir), str(output_dir))

    # The malformed line is synthetic test data.
    (input_dir / "train.csv" / "z.csv").write_text(
        "PlaceID,AverageLandPrice\n1,5\nbroken\n"
    )
    start_query().awaitTermination()
    (input_dir / "train.csv" / "a.csv").write_text("Year,PlaceID\n\n2001,2\n")
    run_and_replay_last_batch(start_query, output_dir)
    assert sorted(read_load_report(spark, str(output_dir)).collect()) == [
        (1, "train.csv", 2, 1, 1, 0, 1),
        (2, "train.csv", 2, 1, 0, 1, 0),
    ]
    readings = spark.read.parquet(f"{output_dir}/readings").select(
        "line_id", "place_id"
    )
    assert sorted(readings.collect()) == [(2, 1), (6, 2)]


def test_later_predictions_update_leaderboard(spark, awkward_dir, tmp_path):
    predictions = stream_in_three_batches(
        spark, awkward_dir, "stored_predictions", tmp_path
    )
    store = PredictionStore(read_table(spark, awkward_dir, "stored_rows"), predictions)
    output_dir = tmp_path / "out"
    run_and_replay_last_batch(
        lambda: start_leaderboard_stream(store, str(output_dir)), output_dir
    )
    expected = run_sql(ensembles_sql.MODEL_RANKING, awkward_dir)
    assert_same_rows(read_leaderboard(spark, str(output_dir)).table(spark), expected)
    ranking = to_sorted_pandas(expected, "score_rank").model
    assert list(pd.read_csv(output_dir / "score.csv").name) == list(ranking)
