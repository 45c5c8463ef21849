"""Find folders that the store no longer references and that can be cleaned up."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import concat, lit, substring_index

from reelwright.sources.store import Store


def list_retired_folders(store: Store) -> DataFrame:
    """Return the ``path`` of every folder removed from its table by a commit, with the commit time as ``retired_at``.

    Jobs never delete data written by an earlier run, because a reader may still be using it. Expire paths retired
    for longer than your longest query through the storage system's lifecycle policy; paths are never reused.
    """
    commit_paths = [store.folder.path("commits/*.json")] if store.version else []
    retired_df = (
        store.spark.read.schema("retired ARRAY<STRING>")
        .json(commit_paths)
        .selectExpr(
            "explode(retired) AS folder",
            "_metadata.file_modification_time AS retired_at",
        )
    )
    return retired_df.select(
        substring_index("folder", "/", 1).alias("table_name"),
        concat(lit(store.folder.path("")), "folder").alias("path"),
        "retired_at",
    )
