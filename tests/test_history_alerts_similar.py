"""Rating history, jump alerts and film rankings on small made-up tables."""

import math
from collections import defaultdict
from datetime import datetime, timedelta

import numpy as np
import pytest

from marquee.catalog import RATING_CHANGES, RATINGS
from marquee.plans import history
from marquee.sources import versions
from marquee.streaming import alerts
from tests.conftest import make_catalog, rows_of

DAY = datetime(2026, 1, 5)


def made_up_feed(seed: int, n: int, titles: int = 4) -> list[tuple]:
    """Changes in arrival order: some late, some with equal times, some delivered twice."""
    rng = np.random.default_rng(seed)
    rows = []
    for i in range(n):
        arrived = DAY + timedelta(hours=3 * i)
        changed = arrived - timedelta(hours=int(rng.choice([0, 0, 0, 3, 30, 71])))
        rating = None if rng.random() < 0.15 else float(rng.choice([4.0, 6.0, 6.1, 8.0]))
        rows.append((i, f"tt{rng.integers(titles)}", rating, int(rng.integers(1, 3)), changed, arrived))
        if rng.random() < 0.2:
            rows.append(rows[-1])
    return rows


BASE = [("tt0", 6.0, 5), ("tt0", 9.0, 1), ("tt1", None, 3), ("tt1", 4.0, 2), ("tt9", 7.0, None)]


def plain_history(base, feed):
    states = {}
    for title, rating, votes in sorted(base, key=lambda r: (r[2] or -1, r[1] or -1)):
        states[title, None] = (rating, votes)
    for _, title, rating, votes, changed, _ in sorted(feed, key=lambda r: r[0]):
        states[title, changed] = (rating, votes)
    rows = defaultdict(list)
    for (title, since), values in sorted(states.items(), key=lambda s: (s[0][0], s[0][1] or datetime.min)):
        if not rows[title] or rows[title][-1][1] != values:
            rows[title].append((since, values))
    return {
        (title, since, until, *values)
        for title, kept in rows.items()
        for (since, values), until in zip(kept, [r[0] for r in kept[1:]] + [None], strict=True)
    }


@pytest.mark.parametrize("batches", [1, 4])
def test_history_is_the_same_however_the_feed_arrives(spark, tmp_path, batches):
    feed = made_up_feed(1, 150)
    store = str(tmp_path / "history")
    history.start_history(spark.createDataFrame(BASE, RATINGS), store, buckets=3)
    order = np.random.default_rng(2).permutation(len(feed))
    for part in np.array_split(order, batches):
        last = history.extend_history(spark.createDataFrame([feed[i] for i in part], RATING_CHANGES), store)
    assert set(rows_of(history.read_history(spark, store))) == plain_history(BASE, feed)
    assert last == batches
    assert history.extend_history(spark.createDataFrame(feed, RATING_CHANGES), store) == last


def test_a_late_change_splits_a_stored_period_even_between_equal_ratings(spark, tmp_path):
    def change(i, rating, hours):
        return (i, "tt0", rating, 5, DAY + timedelta(hours=hours), DAY + timedelta(days=9))

    store = str(tmp_path / "history")
    cat = make_catalog(spark, ratings=[("tt0", 6.0, 5)], rating_changes=[change(1, 8.0, 1), change(2, 8.0, 5)])
    assert history.ratings_history(cat, out_dir=store).count() == 2
    cat = cat.with_tables({"rating_changes": spark.createDataFrame([change(3, 7.0, 3)], RATING_CHANGES)})
    got = sorted(rows_of(history.ratings_history(cat, out_dir=store)), key=lambda r: r[1] or datetime.min)
    at = [None, *(DAY + timedelta(hours=h) for h in (1, 3, 5)), None]
    assert got == [("tt0", a, b, r, 5) for a, b, r in zip(at[:-1], at[1:], [6.0, 8.0, 7.0, 8.0], strict=True)]
    assert history.read_history(spark, store, as_of=1).count() == 2
    with pytest.raises(ValueError, match="no rating history"):
        history.read_history(spark, store, as_of=7)


def plain_alerts(base, feed):
    current = {t: r for t, r, _ in sorted((b for b in base if b[1] is not None), key=lambda b: (b[2] or -1, b[1]))}
    newest, found = {}, []
    for i, title, rating, _, changed, _ in feed:
        if rating is None or (title in newest and (changed, i) <= newest[title]):
            continue
        newest[title] = (changed, i)
        if title in current and abs(current[title] - rating) > 1.95:
            found.append((i, title, changed, current[title], rating))
        current[title] = rating
    return found


@pytest.mark.parametrize("cuts", [[], [70], [20, 21, 90]])
def test_alerts_are_neither_lost_nor_repeated_over_restarts(spark, tmp_path, cuts):
    feed = made_up_feed(3, 120)
    folder, out = str(tmp_path / "feed"), str(tmp_path / "out")
    spark.createDataFrame(BASE, RATINGS).write.parquet(f"{folder}/ratings.parquet")
    for a, b in zip([0, *cuts], [*cuts, len(feed)], strict=True):
        part = spark.createDataFrame(feed[a:b], RATING_CHANGES).coalesce(1)
        part.write.mode("append").parquet(f"{folder}/rating_changes.parquet")
        got = sorted(rows_of(alerts.rating_jump_alerts(spark, folder, out_dir=out)))
        assert got == sorted(plain_alerts(BASE, feed[:b]))
    assert len(got) > 10
    assert sorted(rows_of(alerts.rating_jump_alerts(spark, folder, out_dir=out))) == got


def plain_similar(credits, top):
    cast, known = defaultdict(set), defaultdict(set)
    for film, person in credits:
        cast[film].add(person)
        known[person].add(film)
    rows = set()
    for film, people in cast.items():
        scores = defaultdict(float)
        for p in people:
            for other in known[p] - {film}:
                scores[other] += 1 / math.log(len(known[p]))
        best = sorted((-round(s, 6), other) for other, s in scores.items())[:top]
        rows |= {(film, k + 1, other, -s) for k, (s, other) in enumerate(best)}
    return rows


def test_a_run_that_was_never_committed_stays_unseen(spark, tmp_path):
    store = str(tmp_path)
    assert versions.current_version(spark, store) is None
    first = versions.write_once(spark.range(3), versions.new_run(store))
    versions.commit(spark, store, 0, {"ids": first})
    versions.write_once(spark.range(9), versions.new_run(store))
    assert versions.current_version(spark, store) == (0, {"ids": first})
    assert versions.current_version(spark, store, as_of=1) is None
