"""The parts of a change log, each queried alone, against the whole log."""

from tables import bag

from snaptrail.jobs import history_jobs as H


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_each_kind_of_change_alone_equals_its_part_of_the_log(spark, odd):
    log = rows(H.detect_changes(spark, odd))
    kind = lambda r: "new" if r[3].startswith("NEW_") else "deleted" if r[3].startswith("DELETED_") else "changed"
    for name, job in (("changed", H.cell_changes), ("new", H.new_rows), ("deleted", H.deleted_rows)):
        assert bag(rows(job(spark, odd))) == bag([r for r in log if kind(r) == name])
    assert len(rows(H.never_seen_keys(spark, odd))) == sum(kind(r) == "new" for r in log)
    assert len(rows(H.vanished_keys(spark, odd))) == sum(kind(r) == "deleted" for r in log)
