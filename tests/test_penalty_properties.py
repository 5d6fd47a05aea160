"""Laws of the penalty dataflow, checked against plain sequential loops."""

import datetime as dt
import random

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from roadledger import schemas as S
from roadledger.operators import penalties
from roadledger.plans import fines as fines_plan
from roadledger.sources.store import TableStore
from tests import registry_fixture as fx

DRIVERS = ["8001011111", "8102022222", "7203033333"]
OFFICER = "9005055555"


def _people(spark, scores):
    rows = []
    for pid, score in zip(DRIVERS + [OFFICER], scores + [0]):
        rows.append((pid, "A", "B", dt.date(1980, 1, 1), "x", "a@b.cd", "p", None, score, None, None, None, "citizen"))
    return spark.createDataFrame(rows, S.PEOPLE)


def _batch(spark, fines):
    rows = [(seq, batch_no, dt.datetime(2026, 11, 1) + dt.timedelta(minutes=seq), DRIVERS[d], OFFICER,
             "r", pts, 7, dt.date(2020, 1, 1), "p") for seq, batch_no, d, pts in fines]
    return spark.createDataFrame(rows, S.FINE_BATCH)


def sequential(scores, fines, threshold=10):
    """Row-by-row reference: the score changes on each fine, in arrival order."""
    current = dict(zip(DRIVERS, scores))
    out = {}
    for seq, _, d, pts in sorted(fines):
        pid = DRIVERS[d]
        current[pid] = None if current[pid] is None else current[pid] + pts
        out[seq] = (pid, current[pid], current[pid] is not None and current[pid] > threshold)
    return out, current


fine_lists = st.lists(
    st.tuples(st.integers(0, 2), st.integers(0, 6)), min_size=1, max_size=40,
).map(lambda xs: [(seq * 3 + 1, 1 + seq // 8, d, pts) for seq, (d, pts) in enumerate(xs)])
score_lists = st.lists(st.one_of(st.none(), st.integers(0, 12)), min_size=3, max_size=3)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(fines=fine_lists, scores=score_lists, chunk=st.sampled_from([1, 2, 5, 1 << 20]))
def test_running_scores_equal_sequential_loop(spark, fines, scores, chunk):
    expected, _ = sequential(scores, fines)
    scored = penalties.score_fines(penalties.valid_fines(_batch(spark, fines), _people(spark, scores)), chunk=chunk)
    got = {r.arrival_seq: (r.driver_id, r.new_score, r.banned) for r in scored.collect()}
    assert got == expected


def test_hot_driver_split_over_many_chunks(spark):
    rnd = random.Random(7)
    fines = [(seq, 1, 0 if rnd.random() < 0.6 else rnd.randint(1, 2), rnd.randint(0, 3)) for seq in range(400)]
    expected, _ = sequential([0, 5, None], fines)
    scored = penalties.score_fines(penalties.valid_fines(_batch(spark, fines), _people(spark, [0, 5, None])), chunk=16)
    assert {r.arrival_seq: (r.driver_id, r.new_score, r.banned) for r in scored.collect()} == expected


def test_fine_ids_laws_and_partition_independence(spark):
    fines = [(seq * 5 + 2, 1, seq % 3, 1) for seq in range(50)]
    batch = _batch(spark, fines)
    stored = spark.createDataFrame([(900, DRIVERS[0], OFFICER, "r", 1, 1, dt.date(2020, 1, 1), "p")], S.FINES)
    a = {r.arrival_seq: r.fine_id for r in penalties.assign_fine_ids(batch, stored).collect()}
    b = {r.arrival_seq: r.fine_id for r in penalties.assign_fine_ids(batch.repartition(7), stored).collect()}
    assert a == b
    assert len(set(a.values())) == len(a) and min(a.values()) > 900
    seqs = sorted(a)
    assert all(a[x] < a[y] for x, y in zip(seqs, seqs[1:]))
    empty = spark.createDataFrame([], S.FINES)
    assert min(r.fine_id for r in penalties.assign_fine_ids(batch, empty).collect()) > 0


def test_batches_end_where_one_pass_ends(spark, tmp_path):
    fines = [(seq, 1 + seq // 4, seq % 3, (seq * 7) % 5) for seq in range(20)]
    scores = [0, 9, None]
    folder = fx.write(spark, str(tmp_path / "data"),
                      overrides={"people": _people(spark, scores), "fine_batch": _batch(spark, fines)})
    got = {r.person_id: (r.final_score, r.new_bans) for r in
           fines_plan.record_fines_in_batches(spark, folder, str(tmp_path / "store")).collect()}
    expected, final = sequential(scores, fines)
    bans = {}
    for pid, _, banned in expected.values():
        bans[pid] = bans.get(pid, 0) + int(banned)
    want = {pid: (final[pid], bans.get(pid, 0)) for pid in DRIVERS
            if final[pid] != dict(zip(DRIVERS, scores))[pid] or bans.get(pid, 0) > 0}
    assert got == want
    one = fines_plan.record_fines(spark, folder, str(tmp_path / "one"))
    assert one.filter(F.col("banned")).count() == sum(bans.values())


def test_batches_resume_after_stop(spark, tmp_path):
    fines = [(seq, 1 + seq // 5, seq % 3, 2) for seq in range(15)]
    folder = fx.write(spark, str(tmp_path / "data"),
                      overrides={"people": _people(spark, [0, 0, 0]), "fine_batch": _batch(spark, fines)})
    store = fines_plan.open_store(spark, str(tmp_path / "store"), folder)
    # a run that stopped after its first batch
    fines_plan.record_batch(store, _batch(spark, fines).filter(F.col("batch_no") == 1), note="batch_no=1")
    resumed = fines_plan.record_fines_in_batches(spark, folder, str(tmp_path / "store"))
    assert {r.person_id: r.final_score for r in resumed.collect()} == {d: 10 for d in DRIVERS}
    fines_in_store = fines_plan.open_store(spark, str(tmp_path / "store")).read("fines")
    assert fines_in_store.count() == 15
    assert fines_in_store.select("fine_id").distinct().count() == 15


def test_quarantine_and_valid_add_up(spark):
    fines = [(seq, 1, seq % 3, 1 - (seq % 4)) for seq in range(30)]
    batch = _batch(spark, fines)
    people = _people(spark, [0, 0, 0])
    valid = penalties.valid_fines(batch, people).count()
    bad = penalties.quarantine_fine_batch(batch, people).count()
    assert valid + bad == batch.select("arrival_seq").distinct().count()


def test_replay_counts_negative_points_from_zero(spark):
    rows = [(1, DRIVERS[0], OFFICER, "r", 8, 5, dt.date(2020, 1, 1), "p"),
            (2, DRIVERS[0], OFFICER, "r", 4, 6, dt.date(2019, 1, 1), "p"),
            (3, DRIVERS[0], OFFICER, "r", -3, 7, dt.date(2018, 1, 1), "p"),
            (4, "9999999999", OFFICER, "r", 50, 7, dt.date(2018, 1, 1), "p")]
    fines = spark.createDataFrame(rows, S.FINES)
    got = [(r.fine_id, r.running_score, r.duration) for r in
           penalties.penalty_replay(fines, _people(spark, [None, 0, 0]), chunk=2).orderBy("fine_id").collect()]
    assert got == [(2, 12, 6)]


def test_batches_stopped_between_two_deliveries(spark, tmp_path, monkeypatch):
    """The first delivery is published and the second is not; a rerun records the rest once."""
    fines = [(seq, 1 + seq // 5, seq % 3, 2) for seq in range(15)]
    folder = fx.write(spark, str(tmp_path / "data"),
                      overrides={"people": _people(spark, [0, 0, 0]), "fine_batch": _batch(spark, fines)})
    home, commit = str(tmp_path / "store"), TableStore.commit

    def stop(store, *args, note=None, **kwargs):
        if note == "batch_no=2":
            raise KeyboardInterrupt
        return commit(store, *args, note=note, **kwargs)

    with monkeypatch.context() as patch:
        patch.setattr(TableStore, "commit", stop)
        with pytest.raises(KeyboardInterrupt):
            fines_plan.record_fines_in_batches(spark, folder, home)
    assert fines_plan.open_store(spark, home).read("fines").count() == 5
    resumed = fines_plan.record_fines_in_batches(spark, folder, home)
    assert {r.person_id: r.final_score for r in resumed.collect()} == {d: 10 for d in DRIVERS}
    ids = [r.fine_id for r in fines_plan.open_store(spark, home).read("fines").collect()]
    assert len(ids) == len(set(ids)) == 15
