from pathlib import Path
from threading import Barrier

import pytest

from tillhouse.session import (
    cached,
    default_settings,
    materialize,
    create_scratch_folder,
    scratch_scope,
    run_concurrently,
)
from tillhouse.sinks.files import Location


def test_actions_run_concurrently_and_inherit_scratch_scope_and_local_properties(spark):
    barrier = Barrier(2, timeout=60)

    def action():
        barrier.wait()
        return spark.sparkContext.getLocalProperty("shop.team"), create_scratch_folder(
            spark, "own"
        )

    spark.sparkContext.setLocalProperty("shop.team", "analytics")
    with scratch_scope():
        teams, folders = zip(*run_concurrently(spark, action, action))
        assert all(Location(spark, folder).exists() for folder in folders)
    spark.sparkContext.setLocalProperty("shop.team", None)
    assert teams == ("analytics", "analytics")
    assert not any(Location(spark, folder).exists() for folder in folders)


def test_action_error_is_raised_after_other_actions_complete(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: results.append(spark.range(9).count())
        )
    assert results == [9]


def test_default_settings_do_not_override_session_config(spark, configure):
    configure({"shop.own": "kept"})
    with default_settings(spark, {"shop.own": "default", "shop.unset": "default"}):
        assert (spark.conf.get("shop.own"), spark.conf.get("shop.unset")) == (
            "kept",
            "default",
        )
    assert (spark.conf.get("shop.own"), spark.conf.get("shop.unset", None)) == (
        "kept",
        None,
    )


def test_cached_unpersists_on_failure(spark):
    df = spark.range(3)
    with pytest.raises(KeyError), cached(df):
        assert df.storageLevel.useMemory
        raise KeyError("failure made up for the test")
    assert not df.storageLevel.useMemory


def test_scratch_uses_checkpoint_dir_and_scope_deletes_only_its_own_folders(spark):
    unscoped_folder = create_scratch_folder(spark, "lasting")
    with scratch_scope():
        scoped_files = [
            Path(uri.removeprefix("file://"))
            for uri in materialize(spark.range(3), "scoped").inputFiles()
        ]
        assert all(path.exists() for path in scoped_files)
    assert not any(path.exists() for path in scoped_files)
    assert unscoped_folder.startswith(spark.sparkContext.getCheckpointDir())
    assert Path(unscoped_folder.removeprefix("file:")).is_dir()


def test_directory_listing_preserves_special_characters(spark, tmp_path):
    names = ["a,b", "a b=%41", "商品", "{x}"]
    for name in names:
        (tmp_path / name).mkdir()
    folder = Location(spark, str(tmp_path))
    assert sorted(folder.names()) == sorted(names)
    assert (folder / "商品").names() == (folder / "absent").names() == []
