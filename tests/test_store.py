"""The versioned table store: publishing, current versions, appended reads, failures."""

from __future__ import annotations

import pytest
from pyspark.sql.types import LongType, StructField, StructType

from giftledger.sources import tables

SCHEMA = StructType([StructField("id", LongType())])


def test_current_version_is_the_newest_published(spark, scratch):
    tables.write_and_publish(spark, scratch, [("t", spark.range(3))])
    tables.write_and_publish(spark, scratch, [("t", spark.range(5))])
    assert tables.read_current(spark, scratch, "t").count() == 5
    assert len(tables.Catalog(spark, scratch).paths("t")) == 2


def test_unpublished_writes_stay_invisible(spark, scratch):
    tables.write_and_publish(spark, scratch, [("t", spark.range(3))])
    tables.write_version(spark.range(100), scratch, "t", tables.new_version())
    assert tables.read_current(spark, scratch, "t").count() == 3


def test_a_set_is_published_together_or_not_at_all(spark, scratch):
    def broken():
        raise RuntimeError("stage failed")

    class Failing:
        @property
        def write(self):
            broken()

    with pytest.raises(RuntimeError):
        tables.write_and_publish(spark, scratch, [("a", spark.range(2)), ("b", Failing())])
    with pytest.raises(tables.TableNotFound):
        tables.read_current(spark, scratch, "a")


def test_appended_reads_skip_empty_versions_and_see_all_others(spark, scratch):
    for n in (2, 0, 3):
        version = tables.new_version()
        path = tables.write_version(spark.range(n), scratch, "log", version)
        tables.publish(spark, scratch, version, [("log", path, tables.count_rows(spark, path))])
    catalog = tables.Catalog(spark, scratch)
    assert len(catalog.paths("log")) == 2
    assert sorted(r.id for r in catalog.appended("log", SCHEMA).collect()) == [0, 0, 1, 1, 2]
    assert catalog.appended("missing", SCHEMA).count() == 0


def test_version_prefix_lookup(spark, scratch):
    version = "epoch-000000000007-x"
    tables.publish(spark, scratch, version, [("t", tables.write_version(spark.range(1), scratch, "t", version), -1)])
    catalog = tables.Catalog(spark, scratch)
    assert catalog.has_version_prefix("epoch-000000000007-")
    assert not catalog.has_version_prefix("epoch-000000000008-")


def test_compaction_folds_versions_and_keeps_later_appends(spark, scratch):
    def append(n):
        version = tables.new_version()
        path = tables.write_version(spark.range(n), scratch, "log", version)
        tables.publish(spark, scratch, version, [("log", path, tables.count_rows(spark, path))])

    append(2)
    append(3)
    assert tables.compact_appended(spark, scratch, "log", SCHEMA)
    assert len(tables.Catalog(spark, scratch).paths("log")) == 1
    append(1)
    catalog = tables.Catalog(spark, scratch)
    assert len(catalog.paths("log")) == 2
    assert sorted(r.id for r in catalog.appended("log", SCHEMA).collect()) == [0, 0, 0, 1, 1, 2]
    assert not tables.compact_appended(spark, scratch, "missing", SCHEMA)
