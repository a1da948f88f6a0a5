"""Streams equal batch: landings in several files, a stop and restart, late and repeated rows."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from loadcurve.operators.curves import clean_curves
from loadcurve.operators.telemetry import node_averages
from loadcurve.plans.curves import summarise
from loadcurve.sources.runs import latest_landings, run_records
from loadcurve.sources.telemetry import parse_node_samples
from loadcurve.streaming import landings as LS
from loadcurve.streaming import runs as RS
from loadcurve.streaming import summaries as SS
from loadcurve.streaming import tables
from loadcurve.streaming import telemetry as TS
from tests.helpers import assert_same_rows, data_root


def chunks(table: pa.Table, parts: int) -> list[pa.Table]:
    size = -(-table.num_rows // parts)
    return [table.slice(i * size, size) for i in range(parts)]


def land(pieces: list[pa.Table], folder: str, start: int) -> None:
    """Write pieces as numbered files in folder/landing, as if they had just arrived."""
    landing = os.path.join(folder, "landing")
    os.makedirs(landing, exist_ok=True)
    for i, piece in enumerate(pieces, start=start):
        pq.write_table(piece, os.path.join(landing, f"part-{i:03d}.parquet"))


def late_run_logs(sf_dir: str) -> pa.Table:
    """run_logs in landing order, plus an exact copy and a late re-landing with a new totals line."""
    table = pq.read_table(f"{sf_dir}/run_logs.parquet")
    table = table.sort_by([("landed_at", "ascending"), ("run_id", "ascending")])
    first = table.slice(0, 1)
    relanded = first.set_column(
        first.schema.get_field_index("landed_at"), "landed_at",
        pa.array([dt.datetime(2031, 1, 1)], type=first.schema.field("landed_at").type))
    # A made-up re-landing: the same run directory later, with a different totals line.
    relanded = relanded.set_column(
        relanded.schema.get_field_index("totals_line"), "totals_line",
        pa.array(["12:00:00.000 avg_31-330 1234.5 10.0 4096 100.00 0.75 0.75 0.0 1.0 0.0 0.1 1.0 1.0 1.0"]))
    # A made-up later landing that sets a run aside: its run folder gains '.old'.
    others = table.filter(pc.not_equal(table["run_id"], first["run_id"][0]))
    second = others.slice(0, 1)
    moved = second.set_column(
        second.schema.get_field_index("landed_at"), "landed_at",
        pa.array([dt.datetime(2031, 1, 2)], type=second.schema.field("landed_at").type))
    moved = moved.set_column(
        moved.schema.get_field_index("run_path"), "run_path",
        pa.array([second["run_path"][0].as_py() + ".old"]))
    return pa.concat_tables([table, first, relanded, moved])


def test_run_records_stream_equals_batch_after_restart(spark):
    sf_dir = f"{data_root()}/sf0.01"
    table = late_run_logs(sf_dir)
    folder = tempfile.mkdtemp(prefix="runs-stream-")
    out = os.path.join(folder, "out")
    pieces = chunks(table, 5)
    land(pieces[:2], folder, 0)
    RS.run_until_caught_up(RS.start_run_records_stream(spark, f"{folder}/landing", out, 1))
    land(pieces[2:], folder, 2)
    RS.run_until_caught_up(RS.start_run_records_stream(spark, f"{folder}/landing", out, 1))
    batches_before = sorted(os.listdir(f"{out}/landings"))
    RS.run_until_caught_up(RS.start_run_records_stream(spark, f"{folder}/landing", out, 1))
    assert sorted(os.listdir(f"{out}/landings")) == batches_before
    expected = (run_records(spark.read.parquet(f"{folder}/landing"))
                .select(*[n for n, _ in RS.STREAM_RUN_COLUMNS]))
    assert_same_rows(RS.read_run_table(spark, out), expected.toPandas())
    relanded = RS.read_run_table(spark, out).where("iops = 1234.5").count()
    assert relanded == 1


def test_refresh_summaries_equals_batch_after_restart(spark):
    sf_dir = f"{data_root()}/sf0.01"
    table = late_run_logs(sf_dir)
    folder = tempfile.mkdtemp(prefix="summary-stream-")
    out = os.path.join(folder, "out")
    pieces = chunks(table, 4)
    land(pieces[:1], folder, 0)
    SS.run_until_caught_up(SS.start_refresh_summaries(spark, f"{folder}/landing", out, 1))
    land(pieces[1:], folder, 1)
    SS.run_until_caught_up(SS.start_refresh_summaries(spark, f"{folder}/landing", out, 2))
    batch = summarise(clean_curves(run_records(spark.read.parquet(f"{folder}/landing"))))
    expected = batch.select(*[f"`{n}`" for n, _ in SS.SUMMARY_COLUMNS])
    assert_same_rows(SS.read_summaries(spark, out), expected.toPandas())


def test_node_means_stream_counts_redelivered_lines_once(spark):
    sf_dir = f"{data_root()}/sf0.001"
    table = pq.read_table(f"{sf_dir}/node_lines.parquet")
    again = table.filter(pc.equal(pc.bit_wise_and(table["line_no"], 7), 0))
    folder = tempfile.mkdtemp(prefix="node-stream-")
    out = os.path.join(folder, "out")
    pieces = chunks(pa.concat_tables([table, again]), 4)
    land(pieces[:2], folder, 0)
    TS.run_until_caught_up(TS.start_node_averages_stream(spark, f"{folder}/landing", out, 1))
    land(pieces[2:], folder, 2)
    TS.run_until_caught_up(TS.start_node_averages_stream(spark, f"{folder}/landing", out, 1))
    expected = node_averages(parse_node_samples(spark.read.parquet(f"{sf_dir}/node_lines.parquet")))
    assert_same_rows(TS.read_node_averages(spark, out), expected.toPandas())


def test_replaying_a_batch_changes_nothing(spark):
    sf_dir = f"{data_root()}/sf0.001"
    batch = spark.read.parquet(f"{sf_dir}/run_logs.parquet")
    out = tempfile.mkdtemp(prefix="replay-")
    SS.refresh_batch(spark, SS.changed_runs(batch), 0, out)
    first = SS.read_summaries(spark, out).toPandas()
    SS.refresh_batch(spark, SS.changed_runs(batch), 0, out)
    assert_same_rows(SS.read_summaries(spark, out), first)
    RS.upsert_runs(spark, RS.latest_landing_stream(batch), out, 0)
    runs = RS.read_run_table(spark, out).toPandas()
    RS.upsert_runs(spark, RS.latest_landing_stream(batch), out, 0)
    assert_same_rows(RS.read_run_table(spark, out), runs)


def test_compacted_landings_take_late_batches_in_any_order(spark, monkeypatch):
    monkeypatch.setattr(tables, "FOLD_EVERY", 2)
    folder = tempfile.mkdtemp(prefix="landing-store-")
    out = os.path.join(folder, "out")
    pieces = chunks(late_run_logs(f"{data_root()}/sf0.01"), 6)[::-1]  # newest landings come first
    land(pieces[:4], folder, 0)
    LS.run_until_caught_up(LS.start_landing_store(spark, f"{folder}/landing", out, 1))
    LS.compact(spark, out)
    few = len(LS.landing_table(out).rows(spark).inputFiles())
    stored = LS.landing_table(out).read(spark).toPandas()
    LS.compact(spark, out)
    assert_same_rows(LS.landing_table(out).read(spark), stored)
    land(pieces[4:], folder, 4)
    LS.run_until_caught_up(LS.start_landing_store(spark, f"{folder}/landing", out, 1))
    expected = latest_landings(spark.read.parquet(f"{folder}/landing")).toPandas()
    assert_same_rows(LS.landing_table(out).read(spark), expected)
    LS.compact(spark, out)
    assert_same_rows(LS.landing_table(out).read(spark), expected)
    assert len(LS.landing_table(out).rows(spark).inputFiles()) <= few <= 2


def test_summaries_read_few_files_after_many_batches(spark, monkeypatch):
    monkeypatch.setattr(tables, "FOLD_EVERY", 3)
    folder = tempfile.mkdtemp(prefix="summary-folds-")
    out, files = os.path.join(folder, "out"), []
    table = late_run_logs(f"{data_root()}/sf0.001")
    for i, piece in enumerate(chunks(table, 8)):
        land([piece], folder, i)
        SS.run_until_caught_up(SS.start_refresh_summaries(spark, f"{folder}/landing", out))
        files.append(len(SS.summary_table(out).rows(spark).inputFiles()))
    assert max(files[3:]) <= 4 and len(files) == 8  # the folded rows and up to three batches
    batch = summarise(clean_curves(run_records(spark.read.parquet(f"{folder}/landing"))))
    assert_same_rows(SS.read_summaries(spark, out), batch.select(*[f"`{n}`" for n, _ in SS.SUMMARY_COLUMNS]).toPandas())


def test_a_replaced_table_gives_its_new_rows(spark, tmp_path):
    """Every job that reads a table as a stream starts afresh when the table's file is another."""
    logs = late_run_logs(f"{data_root()}/sf0.001")
    lines = pq.read_table(f"{data_root()}/sf0.001/node_lines.parquet")
    for part in (0, 1):
        pq.write_table(chunks(logs, 2)[part], f"{tmp_path}/run_logs.parquet")
        pq.write_table(chunks(lines, 2)[part], f"{tmp_path}/node_lines.parquet")
        runs = run_records(spark.read.parquet(f"{tmp_path}/run_logs.parquet"))
        for job, expected in [
                (LS.compact_landings, latest_landings(spark.read.parquet(f"{tmp_path}/run_logs.parquet"))),
                (RS.run_records_stream, runs.select(*[n for n, _ in RS.STREAM_RUN_COLUMNS])),
                (SS.refresh_summaries, summarise(clean_curves(runs)).select(*[f"`{n}`" for n, _ in SS.SUMMARY_COLUMNS])),
                (TS.node_averages_stream, node_averages(parse_node_samples(spark.read.parquet(f"{tmp_path}/node_lines.parquet"))))]:
            assert_same_rows(job(spark, str(tmp_path)), expected.toPandas())


def test_files_do_not_pile_up(spark, monkeypatch, tmp_path):
    monkeypatch.setattr(tables, "FOLD_EVERY", 4)
    table = LS.landing_table(str(tmp_path / "out"))
    landings, files = spark.read.parquet(f"{data_root()}/sf0.001/run_logs.parquet").withColumn("live", F.lit(True)).coalesce(1), []
    for batch in range(40):
        table.upsert(spark, tables.stored_batch(spark, landings.limit(batch + 1), str(tmp_path / "out/landings"), batch), batch)
        files.append(sum(f.suffix == ".parquet" for f in tmp_path.rglob("*")))
    assert max(files[8:]) <= 2 * (4 + 2) + 2 * 2 + 4 and table.read(spark).count() == landings.select("run_id").distinct().count()
