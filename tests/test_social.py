from datetime import timedelta
from zoneinfo import ZoneInfo

import pandas as pd
import pytest

from quarry.plans import social
from quarry.streaming import feed
from tests.conftest import assert_same_rows, duck

CASES = [
    (social.followee_counts, social.FOLLOWEE_COUNTS_SQL),
    (social.followees_by_name, social.FOLLOWEES_BY_NAME_SQL),
    (social.top_followee, social.TOP_FOLLOWEE_SQL),
    (social.latest_per_author, social.LATEST_PER_AUTHOR_SQL),
    (social.part_of_day, social.PART_OF_DAY_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf", "odd"])
def test_matches_sql(spark, request, folder, job, sql):
    d = request.getfixturevalue(folder)
    assert_same_rows(job(spark, d), d, sql)


def test_handle_is_case_insensitive(spark, sf):
    a = social.followees_by_name(spark, sf, "zenoblisfenmikor").collect()
    b = social.followees_by_name(spark, sf, "ZENOBLISFENMIKOR").collect()
    assert a == b and len(a) > 0
    assert social.followees_by_name(spark, sf, "no such handle").count() == 0


@pytest.mark.parametrize("folder", ["sf", "odd"])
def test_dedupe_laws(spark, request, folder):
    d = request.getfixturevalue(folder)
    out = social.dedupe(spark, d).toPandas()
    total = spark.read.parquet(f"{d}/posts.parquet").count()
    assert out.msg_id.is_unique
    assert out.n_copies.sum() == total


def test_dst_shift_against_zoneinfo(spark, sf):
    got = social.dst_shift(spark, sf).toPandas().set_index("msg_id")
    raw = social.messages(spark, sf).select("msg_id", "created_ts").toPandas().set_index("msg_id")
    zone, utc = ZoneInfo("Europe/Madrid"), ZoneInfo("UTC")
    differ = 0
    for msg_id, r in raw.iterrows():
        t = r.created_ts.to_pydatetime().replace(tzinfo=utc)
        local = t.astimezone(zone).replace(tzinfo=None)
        elapsed = (t + timedelta(hours=24)).astimezone(zone).replace(tzinfo=None)
        g = got.loc[msg_id]
        assert g.local_ts.to_pydatetime() == local
        assert g.wall_plus_24h.to_pydatetime() == local + timedelta(days=1)
        assert g.elapsed_plus_24h.to_pydatetime() == elapsed
        differ += g.wall_plus_24h != g.elapsed_plus_24h
    assert differ > 0


def _projection(d):
    rows, _ = duck(d, f"SELECT msg_id, {social._FEED_TS_SQL} AS ts, user.screen_name, text FROM posts")
    return sorted(rows, key=lambda r: (r[0], r[3]))


@pytest.mark.parametrize("folder", ["sf", "odd"])
def test_stream_parse_equals_projection(spark, request, folder):
    d = request.getfixturevalue(folder)
    got = sorted((tuple(r) for r in social.stream_parse(spark, d).collect()), key=lambda r: (r[0], r[3]))
    assert got == [tuple(r) for r in _projection(d)]


def test_stream_bbox_equals_filter(spark, sf):
    got = social.stream_bbox(spark, sf).toPandas()
    raw = pd.read_parquet(f"{sf}/posts.parquet")
    w, s, e, n = feed.DEFAULT_BOX
    want = raw[(raw.lon >= w) & (raw.lon <= e) & (raw.lat >= s) & (raw.lat <= n)]
    assert sorted(got.msg_id) == sorted(want.msg_id)


def _split_feed(spark, sf, folder, parts=4):
    rows = spark.read.parquet(f"{sf}/posts.parquet").toPandas()
    for i in range(parts):
        rows.iloc[i::parts].to_parquet(f"{folder}/part-{i}.parquet")
    return len(rows)


def test_stream_restart_loses_and_repeats_nothing(spark, sf, tmp_path):
    src, out, ckpt = tmp_path / "src", tmp_path / "out", tmp_path / "ckpt"
    src.mkdir()
    total = _split_feed(spark, sf, src)
    first = feed.append_to_folder(
        feed.parse_messages(feed.read_feed(spark, str(src), files_per_batch=1)), str(out), str(ckpt), once=False
    )
    while first.isActive and first.lastProgress is None:
        first.awaitTermination(1)
    first.stop()
    assert spark.read.parquet(str(out)).count() < total
    again = feed.append_to_folder(feed.parse_messages(feed.read_feed(spark, str(src), files_per_batch=1)), str(out), str(ckpt))
    again.awaitTermination()
    assert spark.read.parquet(str(out)).count() == total


def test_stream_take_keeps_total_across_restart(spark, sf, tmp_path):
    src, out, ckpt = tmp_path / "src", tmp_path / "out", tmp_path / "ckpt"
    src.mkdir()
    _split_feed(spark, sf, src)
    stream = feed.parse_messages(feed.read_feed(spark, str(src), files_per_batch=1))
    feed.take_first(spark, stream, 5, str(out), str(ckpt))
    assert spark.read.parquet(str(out)).count() == 5
    stream = feed.parse_messages(feed.read_feed(spark, str(src), files_per_batch=1))
    feed.take_first(spark, stream, 5, str(out), str(ckpt))
    assert spark.read.parquet(str(out)).count() == 5
