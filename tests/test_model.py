"""The Spark rules against a record-by-record model, on random streams, in one batch and in random slices."""

import random

from helpers import settings_df
from pulsewatch import schemas
from pulsewatch.operators.liveness import LivenessRun, LivenessState


def model_reports(stream, window, grace):
    """Feed heartbeats one at a time, as the rules describe; return {start: sorted dead}."""
    clock = None
    open_windows = {}
    previous = None
    reports = {}
    for instance, epoch in stream:
        if instance is None or epoch < 0:
            continue
        clock = epoch if clock is None else max(clock, epoch)
        start = epoch - epoch % window
        if start + window + grace > clock:
            open_windows.setdefault(start, set()).add(instance)
        for due in sorted(s for s in open_windows if s + window + grace <= clock):
            live = open_windows.pop(due)
            reports[due] = sorted(previous - live) if previous is not None else []
            previous = live
    return reports


def random_streams(seed, count):
    rng = random.Random(seed)
    streams = []
    for k in range(count):
        window = rng.choice([5, 10, 30])
        grace = rng.choice([0, 0, 3, 10, 40])
        t, rows = 0, []
        fleet = [f"i{j}" for j in range(rng.randint(1, 6))] + [None]
        for _ in range(rng.randint(0, 60)):
            t += rng.choice([0, 1, 2, 5, 20])
            late = rng.choice([0, 0, 0, 3, 15, 60])
            rows.append((rng.choice(fleet), t - late if rng.random() > 0.02 else -1))
        streams.append((f"app{k}", window, grace, rows))
    return streams


def frames(spark, streams):
    rows, seq = [], 0
    order = [(app, r) for app, _, _, stream in streams for r in stream]
    random.Random(0).shuffle(order)  # interleave applications; each keeps its own order below
    per_app = {app: iter(stream) for app, _, _, stream in streams}
    for app, _ in order:
        instance, epoch = next(per_app[app])
        rows.append((app, instance, epoch, seq))
        seq += 1
    heartbeats = spark.createDataFrame(rows, schemas.HEARTBEATS)
    settings = settings_df(spark, [(app, w, g, f"{app}.out") for app, w, g, _ in streams])
    return heartbeats, settings


def expected(streams):
    return {
        (app, start): dead
        for app, w, g, stream in streams
        for start, dead in model_reports(stream, w, g).items()
    }


def collect(df):
    return {(r.application_name, r.start_ms // 1000): list(r.dead_instances) for r in df.collect()}


def test_batch_rules_equal_record_model(spark):
    streams = random_streams(11, 40)
    heartbeats, settings = frames(spark, streams)
    got = collect(LivenessRun(heartbeats, settings, rows_per_bucket=7).reports)
    assert got == expected(streams)


def test_state_carried_across_random_cuts_equals_record_model(spark):
    streams = random_streams(23, 25)
    heartbeats, settings = frames(spark, streams)
    total = heartbeats.count()
    cuts = sorted(random.Random(5).sample(range(1, total), 3))
    state, got = LivenessState.empty(spark), {}
    for lo, hi in zip([0, *cuts], [*cuts, total]):
        part = heartbeats.where((heartbeats.seq >= lo) & (heartbeats.seq < hi))
        run = LivenessRun(part, settings, state=state)
        for key, dead in collect(run.reports).items():
            assert key not in got  # every window is reported once
            got[key] = dead
        nxt = run.next_state()
        state = LivenessState(
            clocks=nxt.clocks.checkpoint(),
            presence=nxt.presence.checkpoint(),
            last_windows=nxt.last_windows.checkpoint(),
        )
    assert got == expected(streams)
