"""Jobs see tables that landed after an earlier call in the same session."""

import shutil

from arenastat.plans.lake import open_lake
from arenastat.sources.tables import LANDING_TABLES, table_path


def test_a_changed_table_opens_a_new_lake(spark, small, tmp_path):
    for name in LANDING_TABLES:
        shutil.copyfile(table_path(small, name), table_path(str(tmp_path), name))
    first = open_lake(spark, str(tmp_path))
    assert open_lake(spark, str(tmp_path)) is first
    docs = spark.read.parquet(table_path(small, "match_docs"))
    docs.limit(3).toPandas().to_parquet(table_path(str(tmp_path), "match_docs"))
    second = open_lake(spark, str(tmp_path))
    assert second is not first and second.table("match_docs").count() == 3
