"""Streaming jobs: many batches, restarts and replayed batches give exact totals."""

import glob
import os
import shutil

import pytest

from fundflow.plans import ingest, ledger, users, versions
from fundflow.streaming import jobs as stream_jobs


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


@pytest.fixture(scope="module")
def parts(spark, data_root, tmp_path_factory):
    """The sf0.01 ledger and export lines split into part files in load order."""
    root = tmp_path_factory.mktemp("parts")
    src = f"{data_root}/sf0.01"
    spark.read.parquet(f"{src}/fund_ledger.parquet").repartitionByRange(6, "loaded_at").write.parquet(f"{root}/fund_ledger")
    spark.read.parquet(f"{src}/ledger_lines.parquet").repartitionByRange(5, "line_id").write.parquet(f"{root}/ledger_lines")
    return str(root)


def _deliver(parts_dir, table, data_dir, count):
    """Copy the first ``count`` part files of ``table`` into the stream's source folder."""
    target = f"{data_dir}/{table}.parquet"
    os.makedirs(target, exist_ok=True)
    files = sorted(glob.glob(f"{parts_dir}/{table}/part-*.parquet"))
    for f in files[:count]:
        dest = f"{target}/{os.path.basename(f)}"
        if not os.path.exists(dest):
            shutil.copy(f, dest)
    return len(files)


def _drop_last_commit(out_dir):
    """Forget that the last batch committed, as if the job died right after writing it."""
    commits = sorted(glob.glob(f"{out_dir}/checkpoint/commits/[0-9]*"), key=lambda p: int(os.path.basename(p)))
    last = commits[-1]
    os.remove(last)
    crc = os.path.join(os.path.dirname(last), "." + os.path.basename(last) + ".crc")
    if os.path.exists(crc):
        os.remove(crc)


def test_daily_flow_stream_survives_restart_and_replay(spark, parts, tmp_path):
    data_dir, out = str(tmp_path / "in"), str(tmp_path / "out")
    _deliver(parts, "fund_ledger", data_dir, 3)
    first = stream_jobs.daily_flow_stream(spark, data_dir, out_dir=out, max_files_per_trigger=1)
    expected_first = ledger.daily_flow(spark.read.parquet(f"{data_dir}/fund_ledger.parquet"))
    assert _rows(first) == _rows(expected_first)

    total = _deliver(parts, "fund_ledger", data_dir, 99)
    _drop_last_commit(out)
    final = stream_jobs.daily_flow_stream(spark, data_dir, out_dir=out, max_files_per_trigger=2)
    full = ledger.daily_flow(spark.read.parquet(f"{parts}/fund_ledger"))
    assert _rows(final) == _rows(full)
    assert len(glob.glob(f"{out}/changes/epoch=*")) >= 1 + (total - 3 + 1) // 2


def test_monthly_active_users_stream_counts_days_once(spark, parts, tmp_path):
    data_dir, out = str(tmp_path / "in"), str(tmp_path / "out")
    _deliver(parts, "fund_ledger", data_dir, 99)
    # Deliver the first part file a second time under another name: every row repeats.
    first = sorted(glob.glob(f"{parts}/fund_ledger/part-*.parquet"))[0]
    shutil.copy(first, f"{data_dir}/fund_ledger.parquet/again-{os.path.basename(first)}")
    got = stream_jobs.monthly_active_users_stream(spark, data_dir, out_dir=out, max_files_per_trigger=1)
    expected = users.monthly_active_users(spark.read.parquet(f"{parts}/fund_ledger"), "2014-08", 5)
    assert _rows(got) == _rows(expected)


def test_ledger_ingest_stream_writes_each_line_once(spark, parts, tmp_path):
    data_dir, out = str(tmp_path / "in"), str(tmp_path / "out")
    _deliver(parts, "ledger_lines", data_dir, 2)
    stream_jobs.ledger_ingest_stream(spark, data_dir, out_dir=out, max_files_per_trigger=1)
    _drop_last_commit(out)
    _deliver(parts, "ledger_lines", data_dir, 99)
    got = stream_jobs.ledger_ingest_stream(spark, data_dir, out_dir=out, max_files_per_trigger=1)
    lines = spark.read.parquet(f"{parts}/ledger_lines")
    assert _rows(got) == _rows(ingest.ledger_ingest(lines))
    rejects = stream_jobs.read_ingested(spark, out, rejects=True)
    assert _rows(rejects) == _rows(ingest.ledger_rejects(lines))


def test_stream_result_is_empty_before_any_input(spark, tmp_path):
    out = str(tmp_path / "out")
    from fundflow.streaming.runner import latest_versions

    empty = latest_versions(spark, f"{out}/changes", ["report_date"], stream_jobs.DAILY_FLOW)
    assert empty.count() == 0 and empty.columns == ["report_date", "total_purchase", "total_redeem"]


def test_city_daily_flow_stream_replays_without_double_counting(spark, parts, data_root, tmp_path):
    from fundflow.plans import cities

    data_dir, out = str(tmp_path / "in"), str(tmp_path / "out")
    spark.read.parquet(f"{data_root}/sf0.01/user_profiles.parquet").write.parquet(f"{data_dir}/user_profiles.parquet")
    _deliver(parts, "fund_ledger", data_dir, 4)
    stream_jobs.city_daily_flow_stream(spark, data_dir, out_dir=out, max_files_per_trigger=2)
    _drop_last_commit(out)
    _deliver(parts, "fund_ledger", data_dir, 99)
    got = stream_jobs.city_daily_flow_stream(spark, data_dir, out_dir=out, max_files_per_trigger=2)
    profiles = spark.read.parquet(f"{data_dir}/user_profiles.parquet")
    expected = cities.city_daily_flow(spark.read.parquet(f"{parts}/fund_ledger"), profiles)
    assert _rows(got) == _rows(expected)


def test_background_mode_keeps_running_until_stopped(spark, parts, tmp_path):
    data_dir, out = str(tmp_path / "in"), str(tmp_path / "out")
    _deliver(parts, "fund_ledger", data_dir, 99)
    stream_jobs.user_active_days_stream(spark, data_dir, out_dir=out, every="1 second")
    query = next(q for q in spark.streams.active if q.name == "user_active_days_stream")
    try:
        query.processAllAvailable()
        from fundflow.streaming.runner import latest_versions

        running = latest_versions(spark, f"{out}/changes", ["user_id"], stream_jobs.USER_ACTIVE_DAYS)
        expected = users.user_active_days(spark.read.parquet(f"{parts}/fund_ledger"))
        assert _rows(running) == _rows(expected)
    finally:
        query.stop()


def test_stream_starts_before_any_file_and_picks_up_later_ones(spark, parts, tmp_path):
    data_dir, out = str(tmp_path / "in"), str(tmp_path / "out")
    os.makedirs(f"{data_dir}/fund_ledger.parquet")
    assert stream_jobs.daily_flow_stream(spark, data_dir, out_dir=out).count() == 0
    _deliver(parts, "fund_ledger", data_dir, 99)
    got = stream_jobs.daily_flow_stream(spark, data_dir, out_dir=out)
    assert _rows(got) == _rows(ledger.daily_flow(spark.read.parquet(f"{parts}/fund_ledger")))


def test_snapshots_fold_many_batches(spark, parts, tmp_path, monkeypatch):
    from fundflow.streaming import runner

    monkeypatch.setattr(runner, "SNAPSHOT_EVERY", 2)
    data_dir, out = str(tmp_path / "in"), str(tmp_path / "out")
    _deliver(parts, "fund_ledger", data_dir, 99)
    got = stream_jobs.daily_flow_stream(spark, data_dir, out_dir=out, max_files_per_trigger=1)
    assert len(glob.glob(f"{out}/changes_snapshots/upto=*")) >= 2
    assert _rows(got) == _rows(ledger.daily_flow(spark.read.parquet(f"{parts}/fund_ledger")))
    # A replayed batch rewrites its snapshot from the earlier ones.
    _drop_last_commit(out)
    again = stream_jobs.daily_flow_stream(spark, data_dir, out_dir=out, max_files_per_trigger=1)
    assert _rows(again) == _rows(got)


def test_city_stream_snapshots_sum_partials(spark, parts, data_root, tmp_path, monkeypatch):
    from fundflow.plans import cities
    from fundflow.streaming import runner

    monkeypatch.setattr(runner, "SNAPSHOT_EVERY", 2)
    data_dir, out = str(tmp_path / "in"), str(tmp_path / "out")
    spark.read.parquet(f"{data_root}/sf0.01/user_profiles.parquet").write.parquet(f"{data_dir}/user_profiles.parquet")
    _deliver(parts, "fund_ledger", data_dir, 99)
    got = stream_jobs.city_daily_flow_stream(spark, data_dir, out_dir=out, max_files_per_trigger=1)
    assert glob.glob(f"{out}/partials_snapshots/upto=*")
    profiles = spark.read.parquet(f"{data_dir}/user_profiles.parquet")
    assert _rows(got) == _rows(cities.city_daily_flow(spark.read.parquet(f"{parts}/fund_ledger"), profiles))


@pytest.mark.parametrize("rows_first", [True, False])
def test_corrections_stream_in_any_order_and_after_a_restart(spark, parts, data_root, tmp_path, rows_first):
    """The newest ledger rows come before older ones, and notices before or after the rows they point to."""
    data_dir, out = str(tmp_path / "in"), str(tmp_path / "out")
    listed = spark.read.parquet(f"{data_root}/sf0.01/ledger_versions.parquet")
    listed.orderBy("loaded_at").repartition(3).write.parquet(f"{tmp_path}/ledger_versions")
    files = sorted(glob.glob(f"{parts}/fund_ledger/part-*.parquet"), reverse=True)
    for table in ["fund_ledger", "ledger_versions"]:
        os.makedirs(f"{data_dir}/{table}.parquet")

    def run():
        return stream_jobs.daily_flow_corrections_stream(spark, data_dir, out_dir=out, max_files_per_trigger=1)

    def deliver_rows(some):
        for file in some:
            shutil.copy(file, f"{data_dir}/fund_ledger.parquet")

    if rows_first:
        deliver_rows(files[:4])
        so_far = spark.read.parquet(f"{data_dir}/fund_ledger.parquet")
        assert _rows(run()) == _rows(ledger.daily_flow(so_far))
    _deliver(str(tmp_path), "ledger_versions", data_dir, 99)
    run()
    for checkpoint in ["totals", "listed"]:
        # The last batch of both queries is done again.
        commits = sorted(glob.glob(f"{out}/checkpoint-{checkpoint}/commits/[0-9]*"), key=lambda p: int(os.path.basename(p)))
        for file in [commits[-1], os.path.join(os.path.dirname(commits[-1]), f".{os.path.basename(commits[-1])}.crc")] if commits else []:
            os.remove(file)
    deliver_rows(files)
    expected = versions.daily_flow_latest_versions(spark.read.parquet(f"{parts}/fund_ledger"), listed)
    assert _rows(run()) == _rows(expected) != _rows(ledger.daily_flow(spark.read.parquet(f"{parts}/fund_ledger")))


def test_a_snapshot_that_is_still_being_written_is_not_read(spark, tmp_path):
    from fundflow.streaming.runner import latest_versions, publish_changes, snapshots_of

    path = str(tmp_path / "changes")
    write = publish_changes(path, ["user_id"], stream_jobs.USER_ACTIVE_DAYS)
    batch = spark.createDataFrame([(1, 5), (2, 6)], stream_jobs.USER_ACTIVE_DAYS)
    write(batch, 0)
    # Half of a snapshot, without the mark that it is finished.
    batch.where("user_id = 1").write.parquet(f"{snapshots_of(path)}/upto=50")
    assert _rows(latest_versions(spark, path, ["user_id"], stream_jobs.USER_ACTIVE_DAYS)) == [(1, 5), (2, 6)]
