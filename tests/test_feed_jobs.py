"""Raw-feed jobs against the plain-Python statement of the feed rules, on the
sf0.01 tables and on the small table with odd rows (nulls, copies, repeats)."""

from __future__ import annotations

import collections
import datetime as dt
import json

import pytest

from postpulse.plans import feed, graph, streams
from tests import feed_reference as R
from tests.helpers import rows_of_df

ROOTS = ["sf001", "odd"]


@pytest.fixture(params=ROOTS)
def root(request):
    return request.getfixturevalue(request.param)


def _sorted(rows):
    return sorted(rows, key=lambda r: tuple((x is None, str(type(x)), x if x is not None else 0) for x in r))


def check(df, expected, columns):
    got = rows_of_df(df, columns)
    want = _sorted([tuple(r) for r in expected])
    assert len(got) == len(want)
    assert got == want
    return len(got)


def test_parse_status_counts_add_up(spark, root):
    st = feed.parse_posts(spark, root)
    lines = R.lines(root)
    assert st.count() == len(lines)
    want = collections.Counter(R.status(v) for _, v in lines.values())
    got = collections.Counter(r["status"] for r in st.collect())
    assert got == want
    assert feed.feed_rejects(spark, root).count() == want["malformed"] + want["no_text"]


def test_post_fields(spark, root):
    rows = []
    for n, _, _, o in R.accepted(root):
        def struct(key, fields):
            v = o.get(key)
            return tuple(f(v) for f in fields) if isinstance(v, dict) else None
        coords = struct("coordinates", [lambda v: R.as_str(v.get("type")),
                                        lambda v: tuple(R.as_num(x) for x in v["coordinates"])
                                        if isinstance(v.get("coordinates"), list) else None])
        rows.append((n, R.as_str(o.get("created_at")), R.as_int(o.get("id")), o["text"], R.as_str(o.get("source")),
                     R.as_int(o.get("favorite_count")), coords,
                     struct("place", [lambda v: R.as_str(v.get("full_name")), lambda v: R.as_str(v.get("country_code"))]),
                     o.get("truncated") if isinstance(o.get("truncated"), bool) else None,
                     R.as_int(o.get("in_reply_to_status_id")), R.as_int(o.get("in_reply_to_user_id")),
                     struct("user", [lambda v: R.as_int(v.get("id")), lambda v: R.as_str(v.get("screen_name"))]),
                     struct("extended_tweet", [lambda v: R.as_str(v.get("full_text"))]),
                     R.as_int(o.get("retweet_count")), R.as_str(o.get("lang")), R.as_str(o.get("timestamp_ms")),
                     None if o.get("entities") is None else json.dumps(o["entities"], sort_keys=True)))
    df = feed.post_fields(spark, root)
    got = []
    for r in df.collect():
        def tup(s):
            return None if s is None else tuple(tuple(x) if isinstance(x, list) else x for x in s)
        ent = None if r["entities"] is None else json.dumps(json.loads(r["entities"]), sort_keys=True)
        got.append((r["line_no"], r["created_at"], r["id"], r["text"], r["source"], r["favorite_count"],
                    tup(r["coordinates"]), tup(r["place"]), r["truncated"], r["in_reply_to_status_id"],
                    r["in_reply_to_user_id"], tup(r["user"]), tup(r["extended_tweet"]), r["retweet_count"],
                    r["lang"], r["timestamp_ms"], ent))
    assert _sorted(got) == _sorted(rows)


def test_post_full_text(spark, root):
    want = []
    for n, _, _, o in R.accepted(root):
        full = R.as_str(R.obj_get(o, "extended_tweet", "full_text")) if isinstance(o.get("extended_tweet"), dict) else None
        want.append((n, full if full is not None else o["text"]))
    check(feed.post_full_text(spark, root), want, ["line_no", "full_text"])


def test_filters(spark, root):
    acc = R.accepted(root)
    langs = [(n, R.as_int(o.get("id")), o.get("lang")) for n, _, _, o in acc if o.get("lang") == "en"]
    check(feed.language_filter(spark, root), langs, ["line_no", "id", "lang"])
    box = [(n, *R.point(o)) for n, _, _, o in acc if R.in_box(*R.point(o))]
    check(feed.bounding_box_filter(spark, root), box, ["line_no", "lon", "lat"])
    sub = []
    for n, _, _, o in acc:
        ib, ht = R.in_box(*R.point(o)), "#" in o["text"].lower()
        if o.get("lang") == "en" and (ib or ht):
            sub.append((n, ib, ht))
    check(feed.subscription_filter(spark, root), sub, ["line_no", "in_box", "has_term"])


@pytest.mark.parametrize("listed", [feed.LISTED, 0])  # terms as a constant, and through the index
def test_keyword_jobs(spark, root, listed):
    terms = R.track_terms(root)
    lowered = sorted({t.lower() for t in terms})
    acc = R.accepted(root)
    kf = [(n, sum(1 for t in lowered if t in o["text"].lower())) for n, _, _, o in acc]
    check(feed.keyword_filter(spark, root, listed), [r for r in kf if r[1] > 0], ["line_no", "n_terms"])
    routed = [(n, t, v) for n, _, v, o in acc for t in terms if t.lower() in o["text"].lower()]
    check(feed.keyword_topic_router(spark, root, listed=listed), routed, ["line_no", "topic", "value"])
    check(feed.keyword_topic_records(spark, root, listed), [(n, t, None, v.encode()) for n, t, v in routed],
          ["line_no", "topic", "key", "value"])


def test_id_keyed_counts(spark, root):
    acc = R.accepted(root)
    with_id = [r for r in acc if R.is_int(r[3].get("id"))]
    first = R.first_per_id(with_id, lambda r: r[3]["id"])
    countries = collections.Counter(
        R.as_str(r[3]["place"].get("country_code")) if isinstance(r[3].get("place"), dict) else None
        for r in first.values())
    check(feed.country_post_counts(spark, root), countries.items(), ["country", "n_posts"])
    geo = [r for r in with_id if R.point(r[3])[0] is not None and R.point(r[3])[1] is not None]
    cells = collections.Counter()
    for r in R.first_per_id(geo, lambda r: r[3]["id"]).values():
        lon, lat = R.point(r[3])
        import math
        cells[(math.floor(lon), math.floor(lat))] += 1
    check(feed.geo_grid_counts(spark, root), [(a, b, c) for (a, b), c in cells.items()],
          ["cell_lon", "cell_lat", "n_posts"])
    dedup = [(i, r[0], r[1]) for i, r in first.items()]
    check(feed.dedup_redelivered_posts(spark, root), dedup, ["id", "line_no", "received_at"])
    check(streams.dedup_redelivered_posts(spark, root), dedup, ["id", "line_no", "received_at"])


def test_hashtag_post_ids_and_users(spark, root):
    acc = [r for r in R.accepted(root) if R.is_int(r[3].get("id"))]
    ids = collections.defaultdict(set)
    for _, _, _, o in acc:
        for t in R.hashtags(o["text"]):
            ids[t].add(o["id"])
    check(feed.hashtag_post_ids(spark, root), [(t, len(s), tuple(sorted(s))) for t, s in ids.items()],
          ["hashtag", "n_posts", "ids"])
    users = collections.defaultdict(set)
    for _, _, _, o in R.accepted(root):
        u = R.as_int(R.obj_get(o, "user", "id")) if isinstance(o.get("user"), dict) else None
        if u is not None:
            for t in R.hashtags(o["text"]):
                users[t].add(u)
    est = {r["hashtag"]: r["est_users"] for r in feed.approx_distinct_users_per_hashtag(spark, root).collect()}
    assert set(est) == set(users)
    assert all(abs(est[t] - len(u)) <= 0.05 * len(u) for t, u in users.items())


def test_user_activity_and_late_posts(spark, root):
    acc = R.accepted(root)
    rows = [r for r in acc if R.is_int(r[3].get("id")) and isinstance(r[3].get("user"), dict)
            and R.is_int(r[3]["user"].get("id"))]
    first = R.first_per_id(rows, lambda r: r[3]["id"])
    agg = {}
    for r in first.values():
        o = r[3]
        u = o["user"]["id"]
        a = agg.setdefault(u, [0, 0, None, None])
        a[0] += 1
        a[1] += len(R.hashtags(o["text"]))
        c = R.created(o)
        if c is not None:
            a[2] = c if a[2] is None else min(a[2], c)
            a[3] = c if a[3] is None else max(a[3], c)
    check(feed.user_activity(spark, root), [(u, *a) for u, a in agg.items()],
          ["user_id", "n_posts", "n_hashtags", "first_created", "last_created"])
    late = []
    for n, rec, _, o in acc:
        c = R.created(o)
        if c is not None and (rec - c) > dt.timedelta(minutes=10):
            late.append((n, R.as_int(o.get("id")), c, rec, int((rec - c).total_seconds() // 1)))
    check(feed.late_post_report(spark, root), late, ["line_no", "id", "created", "received_at", "delay_seconds"])


def test_user_sessions(spark, root):
    acc = R.accepted(root)
    rows = [r for r in acc if R.is_int(r[3].get("id")) and isinstance(r[3].get("user"), dict)
            and R.is_int(r[3]["user"].get("id")) and R.created(r[3]) is not None]
    first = R.first_per_id(rows, lambda r: r[3]["id"])
    per_user = collections.defaultdict(list)
    for r in first.values():
        per_user[r[3]["user"]["id"]].append(R.created(r[3]))
    want = []
    gap = dt.timedelta(minutes=30)
    for u, times in per_user.items():
        times.sort()
        start, last, n = times[0], times[0], 1
        for t in times[1:]:
            if t - last >= gap:
                want.append((u, start, last + gap, n))
                start, n = t, 0
            last = t
            n += 1
        want.append((u, start, last + gap, n))
    check(feed.user_sessions(spark, root), want, ["user_id", "session_start", "session_end", "n_posts"])


def _reply_posts(root):
    acc = [r for r in R.accepted(root) if R.is_int(r[3].get("id"))]
    first = R.first_per_id(acc, lambda r: r[3]["id"])
    return {i: R.as_int(r[3].get("in_reply_to_status_id")) for i, r in first.items()}


def test_reply_graph(spark, root):
    acc = [r for r in R.accepted(root) if R.is_int(r[3].get("id")) and isinstance(r[3].get("user"), dict)
           and R.is_int(r[3]["user"].get("id")) and R.is_int(r[3].get("in_reply_to_user_id"))]
    first = R.first_per_id(acc, lambda r: r[3]["id"])
    edges = collections.Counter((r[3]["user"]["id"], r[3]["in_reply_to_user_id"]) for r in first.values())
    check(feed.reply_graph_edges(spark, root), [(a, b, c) for (a, b), c in edges.items()],
          ["src_user", "dst_user", "n_replies"])

    parent = _reply_posts(root)
    want = []
    for i in parent:
        seen, cur, d = {i}, i, 0
        while parent.get(cur) is not None and parent[cur] in parent:
            cur = parent[cur]
            d += 1
            if cur in seen:
                cur, d = None, None
                break
            seen.add(cur)
        want.append((i, cur, d))
    check(graph.reply_chain_roots(spark, root), want, ["id", "root_id", "depth"])
    sizes = collections.defaultdict(lambda: [0, 0])
    for _, r, d in want:
        if r is not None:
            sizes[r][0] += 1
            sizes[r][1] = max(sizes[r][1], d)
    check(graph.reply_thread_sizes(spark, root), [(r, a, b) for r, (a, b) in sizes.items()],
          ["root_id", "n_posts", "max_depth"])


def test_reply_hashtag_spread(spark, root):
    acc = [r for r in R.accepted(root) if R.is_int(r[3].get("id"))]
    first = R.first_per_id(acc, lambda r: r[3]["id"])
    parent = {i: R.as_int(r[3].get("in_reply_to_status_id")) for i, r in first.items()}
    root_of = {}
    for i in parent:
        seen, cur = {i}, i
        while parent.get(cur) is not None and parent[cur] in parent:
            cur = parent[cur]
            if cur in seen:
                cur = None
                break
            seen.add(cur)
        root_of[i] = cur
    size = collections.Counter(r for r in root_of.values() if r is not None)
    threads = collections.defaultdict(set)
    for i, r in first.items():
        if root_of[i] is not None:
            for t in R.hashtags(r[3]["text"]):
                threads[t].add(root_of[i])
    want = [(t, len(rs), max(size[x] for x in rs)) for t, rs in threads.items()]
    assert check(graph.reply_hashtag_spread(spark, root), want, ["hashtag", "n_threads", "largest_thread"]) > 0


def test_archive_jobs(spark, root):
    acc = R.accepted(root)

    def jtext(v):
        # Parsed JSON compares numbers by value (100.0 equals 100); a sorted
        # dump with floats makes that comparison by text.
        def floats(x):
            if isinstance(x, dict):
                return {k: floats(v) for k, v in x.items()}
            if isinstance(x, list):
                return [floats(v) for v in x]
            return float(x) if type(x) is int else x
        return None if v is None else json.dumps(floats(v), sort_keys=True)

    def archive_row(n, o):
        return (n, R.as_str(o.get("created_at")), R.as_int(o.get("id")), o["text"], R.as_str(o.get("source")),
                R.as_int(o.get("favorite_count")), jtext(o.get("coordinates")), jtext(o.get("place")))

    def norm(df):
        out = []
        for r in df.collect():
            out.append((r["line_no"], r["created_at"], r["id"], r["text"], r["source"], r["favorite_count"],
                        None if r["coordinates"] is None else jtext(json.loads(r["coordinates"])),
                        None if r["place"] is None else jtext(json.loads(r["place"]))))
        return _sorted(out)

    assert norm(streams.csv_archive(spark, root)) == _sorted([archive_row(n, o) for n, _, _, o in acc])
    subscribed = [archive_row(n, o) for n, _, _, o in acc
                  if o.get("lang") == "en" and (R.in_box(*R.point(o)) or "#" in o["text"].lower())]
    assert norm(streams.ingest_posts(spark, root)) == _sorted(subscribed)


def test_archive_upsert(spark, root):
    versions, deleted = {}, set()
    for n, (_, v) in sorted(R.lines(root).items()):
        o = R.parse(v)
        if o is None:
            continue
        d = R.obj_get(o, "delete", "status", "id")
        if R.is_int(d):
            deleted.add(d)
        if isinstance(o.get("text"), str) and R.is_int(o.get("id")):
            versions[o["id"]] = (o["id"], n, o["text"], R.as_int(o.get("favorite_count")),
                                 R.as_int(o.get("retweet_count")))
    want = [v for i, v in versions.items() if i not in deleted]
    check(streams.archive_upsert(spark, root), want, ["id", "line_no", "text", "favorite_count", "retweet_count"])


def test_hourly_counts_and_relay(spark, root):
    acc = R.accepted(root)
    c = collections.Counter()
    for _, _, _, o in acc:
        t = R.created(o)
        if t is not None:
            for h in R.hashtags(o["text"]):
                c[(t.replace(minute=0, second=0, microsecond=0), h)] += 1
    want = [(a, b, n) for (a, b), n in c.items()]
    check(feed.hashtag_counts_hourly(spark, root), want, ["window_start", "hashtag", "n"])
    # The stream allows a week of lateness, so every line counts.
    check(streams.hashtag_counts_hourly(spark, root), want, ["window_start", "hashtag", "n"])
    import re
    relay = [(n, i, piece) for n, _, _, o in acc for i, piece in enumerate(re.split(r"\r\n|\r|\n", o["text"]))]
    check(streams.relay_ingest_lines(spark, root), relay, ["line_no", "piece", "value"])


def test_mention_edges(spark, root):
    acc = [r for r in R.accepted(root) if R.is_int(r[3].get("id")) and isinstance(r[3].get("user"), dict)
           and R.is_int(r[3]["user"].get("id"))]
    first = R.first_per_id(acc, lambda r: r[3]["id"])
    edges = collections.Counter()
    for r in first.values():
        for m in {p for p in r[3]["text"].split(" ") if p.startswith("@") and len(p) > 1}:
            edges[(r[3]["user"]["id"], m)] += 1
    check(feed.mention_edges(spark, root), [(a, b, c) for (a, b), c in edges.items()],
          ["src_user", "mention", "n_posts"])


def test_retweet_edges(spark, root):
    acc = [r for r in R.accepted(root) if R.is_int(r[3].get("id")) and isinstance(r[3].get("user"), dict)
           and R.is_int(r[3]["user"].get("id")) and r[3]["text"].startswith("RT @")]
    first = R.first_per_id(acc, lambda r: r[3]["id"])
    edges = collections.Counter()
    for r in first.values():
        rest = r[3]["text"][4:]
        if ":" in rest:
            edges[(r[3]["user"]["id"], rest.split(":", 1)[0])] += 1
    n = check(feed.retweet_edges(spark, root), [(a, b, c) for (a, b), c in edges.items()],
              ["src_user", "handle", "n_retweets"])
    assert n > 0


def test_post_feed_source_keeps_every_line_once(spark, root):
    lines = R.lines(root)
    check(streams.post_feed_source(spark, root), [(n, rec, v) for n, (rec, v) in lines.items()],
          ["line_no", "received_at", "value"])
