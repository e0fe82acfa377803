"""Where runs keep their output, and how dataset specs are read from plain dicts."""

from parity.session import WORK_DIR_CONF, checkpoint_dir, scratch_dir, work_dir
from parity.sources.spec import DatasetSpec


def test_work_dir_follows_checkpoint_dir(spark):
    base = checkpoint_dir(spark)
    assert base and work_dir(spark) == base + "/parity"
    assert spark.sparkContext.getCheckpointDir() is not None


def test_explicit_work_dir_wins(spark):
    spark.conf.set(WORK_DIR_CONF, "/tmp/parity-explicit-work")
    try:
        assert work_dir(spark) == "/tmp/parity-explicit-work"
    finally:
        spark.conf.unset(WORK_DIR_CONF)


def test_scratch_dirs_are_fresh(spark):
    a, b = scratch_dir(spark, "x"), scratch_dir(spark, "x")
    assert a != b and a.startswith(work_dir(spark) + "/x/")


def test_spec_from_dict_parses_exclusions():
    spec = DatasetSpec.from_dict({"format": "delimited", "path": "/p", "exclude": "a, b ,", "delimiter": "|"})
    assert spec.exclude == ("a", "b") and spec.delimiter == "|" and spec.format == "delimited"
