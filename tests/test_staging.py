from candlehouse.plans import ingest
from candlehouse.schemas import ARCHIVE_SCHEMA
from candlehouse.sources.archive import Archive
from candlehouse.storage import RunFolder
from tests.builders import archive_row, deliver, make_dataframe, messages, payload
from tests.comparing import assert_rows_equal

HUGE_METHOD_LIMIT_KEY = "spark.sql.codegen.hugeMethodLimit"


def test_staging_caps_codegen_method_size_at_jit_limit(spark, tmp_path, monkeypatch):
    original_limit = spark.conf.get(HUGE_METHOD_LIMIT_KEY)
    observed_limits = []
    original_stage = RunFolder.stage

    def spy_stage(run_folder, df):
        observed_limits.append(int(spark.conf.get(HUGE_METHOD_LIMIT_KEY)))
        return original_stage(run_folder, df)

    monkeypatch.setattr(RunFolder, "stage", spy_stage)
    Archive(spark, str(tmp_path / "archive")).append(
        make_dataframe(spark, [archive_row()], ARCHIVE_SCHEMA)
    )
    assert (
        observed_limits == [8000]
        and spark.conf.get(HUGE_METHOD_LIMIT_KEY) == original_limit
    )


def test_archive_and_quarantine_share_one_staged_copy(spark, tmp_path, monkeypatch):
    staged_dfs, original_stage = [], RunFolder.stage

    def spy_stage(run_folder, df):
        staged_dfs.append(df)
        return original_stage(run_folder, df)

    monkeypatch.setattr(RunFolder, "stage", spy_stage)
    log = deliver(spark, tmp_path / "log", messages([payload(), None]))
    archive = Archive(spark, f"{tmp_path}/archive")
    counts = ingest.archive_with_quarantine(
        log, "candles", archive, str(tmp_path / "quarantine")
    )
    assert len(staged_dfs) == 1 and counts == dict.fromkeys(ingest.OUTCOMES, 0) | {
        "archived": 1,
        "tombstone": 1,
    }
    assert_rows_equal(archive.read(), [archive_row()])
