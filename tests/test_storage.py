"""Tests for write-once output folders and merge tables."""

from pathlib import Path

import pytest
from starsift.sources.output import VersionedTableWriter

SCHEMA = "key bigint, total bigint, latest bigint"
MERGE_AGGREGATIONS = {"total": "sum", "latest": "max"}


def test_existing_table_is_not_rebuilt(spark, output):
    assert output.table("numbers", spark.range(3)).count() == 3
    assert output.table("numbers", lambda: pytest.fail("built twice")).count() == 3


def test_interrupted_write_is_not_published(spark, output):
    def write_then_fail(path):
        spark.range(100).write.parquet(path)
        raise InterruptedError

    with pytest.raises(InterruptedError):
        output.publish("numbers", write_then_fail)
    assert output.names() == []
    assert output.table("numbers", spark.range(3)).count() == 3


def test_write_preserves_unrelated_files(spark, output):
    note_path = Path(output.path, "note.txt")
    note_path.parent.mkdir()
    note_path.write_text("keep")
    output.table("numbers", spark.range(3))
    assert note_path.read_text() == "keep"


def test_retention_only_deletes_versions_from_current_run(spark, output):
    output.table("v0", spark.range(1))
    writer = VersionedTableWriter(output, keep=2)
    for name in ("v0", "v1", "v2", "v2", "v3"):
        writer.add(name, spark.range(1))
    assert output.names() == ["v0", "v2", "v3"]


def test_empty_partitioned_table_preserves_columns(spark, output):
    df = output.table(
        "none", spark.range(0).selectExpr("id", "'a' AS split"), ["split"]
    )
    assert (df.columns, df.count()) == (["id", "split"], 0)


def test_resume_with_different_settings_raises(output):
    output.claim("job", seed=1)
    output.claim("job", seed=1)
    with pytest.raises(ValueError, match="new output folder"):
        output.claim("job", seed=2)
