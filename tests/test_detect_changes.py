from tables import bag, duck

from snaptrail.jobs import history_jobs as J


def test_detect_changes_matches_reference_sql(spark, sf001):
    got = J.detect_changes(spark, sf001).collect()
    want = duck(J.DETECT_CHANGES_SQL, sf001)
    assert len(got) == len(want)
    assert bag(got) == bag(want)
