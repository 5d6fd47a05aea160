"""Streams equal their batch jobs over several micro-batches and a restart."""

import datetime as dt
import os

from roadledger import schemas as S
from roadledger.operators import penalties
from roadledger.streaming import penalties as stream_pen
from roadledger.streaming import reports as stream_rep
from roadledger.streaming import unordered
from tests import registry_fixture as fx

DRIVERS = ["8001011111", "8102022222", "7203033333"]
OFFICER = "9005055555"


def _people(spark):
    rows = [(pid, "A", "B", dt.date(1980, 1, 1), "x", "a@b.cd", "p", None, score, None, None, None, "citizen")
            for pid, score in zip(DRIVERS + [OFFICER], [0, 8, None, 0])]
    return spark.createDataFrame(rows, S.PEOPLE)


def _fines(seqs):
    out = []
    for seq in seqs:
        officer = OFFICER if seq % 11 else "0000000000"  # an unknown officer now and then
        out.append((seq, 1 + seq // 10, dt.datetime(2026, 11, 1) + dt.timedelta(hours=seq),
                    DRIVERS[seq % 3], officer, "r", seq % 4, 30, dt.date(2021, 1, 1), "p"))
    return out


def _land(spark, folder, rows, part):
    spark.createDataFrame(rows, S.FINE_BATCH).coalesce(1).write.parquet(os.path.join(folder, f"part={part:03d}"))


def _rows(df, cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_penalty_stream_equals_batch_across_restart(spark, tmp_path):
    landing = str(tmp_path / "landing")
    people = _people(spark)
    seqs = list(range(60))
    batches = [seqs[0:20], seqs[20:40] + [39, 19], seqs[40:60]]  # re-sent copies across micro-batches
    _land(spark, landing, _fines(batches[0]), 0)
    _land(spark, landing, _fines(batches[1]), 1)
    out = str(tmp_path / "out")

    def stream():
        return spark.readStream.schema(S.FINE_BATCH).option("maxFilesPerTrigger", 1).parquet(
            os.path.join(landing, "*"))

    stream_pen.run_penalty_stream(spark, stream(), people, out)
    _land(spark, landing, _fines(batches[2]), 2)
    store = stream_pen.run_penalty_stream(spark, stream(), people, out)  # restart from the checkpoint
    all_rows = spark.createDataFrame(_fines(seqs), S.FINE_BATCH)
    batch = penalties.score_fines(penalties.valid_fines(all_rows, people))
    cols = ["arrival_seq", "driver_id", "new_score", "banned"]
    assert _rows(store.read("scored_fines"), cols) == _rows(batch, cols)
    ban_cols = ["arrival_seq", "driver_id", "officer_id", "reason", "duration", "issued_on"]
    assert _rows(store.read("automatic_bans"), ban_cols) == _rows(penalties.automatic_bans(people, all_rows), ban_cols)
    scores = {r.driver_id: (r.score, r.fines) for r in stream_pen.latest_scores(store.read("scored_fines")).collect()}
    expected = {r.person_id: r.score for r in penalties.driver_scores(people, all_rows).collect()}
    assert {d: s for d, (s, _) in scores.items()} == {d: expected[d] for d in scores}
    assert sum(n for _, n in scores.values()) == penalties.valid_fines(all_rows, people).count()


def test_late_micro_batches_read_no_more_than_early_ones(spark, tmp_path, monkeypatch):
    landing, width = str(tmp_path / "landing"), 10
    people, read = _people(spark), []
    for part in range(20):
        copies = [part * 10 - 3] if part else []  # re-sent in the next micro-batch
        _land(spark, landing, _fines([*range(part * 10, part * 10 + 10), *copies]), part)

    def noted(store, table, batch, own_width, search=stream_pen.stored_arrivals):
        found = search(store, table, batch, own_width)
        totals = store.manifest().get("driver_totals", ([], None))[0]
        read.append((len(found.inputFiles()), len(totals)))
        return found

    monkeypatch.setattr(stream_pen, "stored_arrivals", noted)
    stream = spark.readStream.schema(S.FINE_BATCH).option("maxFilesPerTrigger", 1).parquet(os.path.join(landing, "*"))
    store = stream_pen.run_penalty_stream(spark, stream, people, str(tmp_path / "out"), width=width)
    assert len(read) == 20 and max(files for files, _ in read) <= 8 and max(parts for _, parts in read) <= stream_pen.REDUCE_AFTER
    all_rows = spark.createDataFrame(_fines(range(200)), S.FINE_BATCH)
    cols = ["arrival_seq", "driver_id", "new_score", "banned"]
    assert _rows(store.read("scored_fines"), cols) == _rows(penalties.score_fines(penalties.valid_fines(all_rows, people)), cols)
    totals = stream_pen.latest_scores(store.read("scored_fines"))
    assert _rows(stream_pen.driver_totals(store), totals.columns) == _rows(totals, totals.columns)


def test_quarantine_stream_quarantines_copies_once(spark, tmp_path):
    landing = str(tmp_path / "landing")
    people = _people(spark)
    _land(spark, landing, _fines(range(0, 30)), 0)
    _land(spark, landing, _fines([22, 23] + list(range(30, 45))), 1)
    stream = spark.readStream.schema(S.FINE_BATCH).option("maxFilesPerTrigger", 1).parquet(os.path.join(landing, "*"))
    store = stream_pen.run_quarantine_stream(spark, stream, people, str(tmp_path / "out"))
    all_rows = spark.createDataFrame(_fines(range(45)), S.FINE_BATCH)
    cols = ["arrival_seq", "driver_id", "officer_id", "rules"]
    got = sorted((r.arrival_seq, r.driver_id, r.officer_id, tuple(r.rules)) for r in store.read("fine_quarantine").collect())
    want = sorted((r.arrival_seq, r.driver_id, r.officer_id, tuple(r.rules))
                  for r in penalties.quarantine_fine_batch(all_rows, people).select(*cols).collect())
    assert got == want and len(got) > 0


def test_unordered_stream_revises_to_batch(spark, tmp_path):
    landing = str(tmp_path / "landing")
    people = _people(spark)
    seqs = list(range(60))
    for part, chunk in enumerate([seqs[20:40], seqs[0:20], seqs[40:60]]):  # out of arrival order
        _land(spark, landing, _fines(chunk), part)
    stream = spark.readStream.schema(S.FINE_BATCH).option("maxFilesPerTrigger", 1).parquet(os.path.join(landing, "*"))
    store = unordered.run_unordered_stream(spark, stream, people, str(tmp_path / "out"))
    got = unordered.current_scores(store.read("revised_fines"))
    all_rows = spark.createDataFrame(_fines(seqs), S.FINE_BATCH)
    batch = penalties.score_fines(penalties.valid_fines(all_rows, people))
    cols = ["arrival_seq", "driver_id", "new_score", "banned"]
    assert _rows(got, cols) == _rows(batch, cols)
    assert store.read("revised_fines").filter("revision > 0").count() > 0


def test_recovery_rate_resumes_counts_after_restart(spark, tmp_path):
    reg = fx.tables(spark)
    landing = str(tmp_path / "thefts")
    reg["thefts"].filter("theft_id <= 2").coalesce(1).write.parquet(os.path.join(landing, "part=0"))

    def stream():
        return spark.readStream.schema(S.THEFTS).parquet(os.path.join(landing, "*"))

    out = str(tmp_path / "rate")
    first = stream_rep.run_recovery_stream(spark, stream(), out).read("recovery_rate").first()
    assert (first.found, first.total, first.percent) == (1, 2, 50.0)
    reg["thefts"].filter("theft_id > 2").coalesce(1).write.parquet(os.path.join(landing, "part=1"))
    again = stream_rep.run_recovery_stream(spark, stream(), out).read("recovery_rate").first()
    assert (again.found, again.total, again.percent) == (2, 5, 40.0)


def test_sink_ignores_a_replayed_micro_batch(spark, tmp_path):
    from roadledger.sources.store import TableStore
    from roadledger.streaming.io import StoreSink
    store = TableStore(spark, str(tmp_path / "store"), {"t": S.THEFTS})
    sink = StoreSink(store, lambda b: {"t": b})
    rows = fx.tables(spark)["thefts"]
    sink(rows, 0)
    sink(rows, 0)  # the same micro-batch delivered again after a restart
    sink(rows.filter("theft_id = 1"), 1)
    assert store.read("t").count() == 6
