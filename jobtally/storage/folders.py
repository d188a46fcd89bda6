"""Resolve directories for intermediate and final output, always on storage shared by all executors."""

import os
import uuid

from pyspark.sql import DataFrame, SparkSession

from jobtally.session import is_local_mode

SHARED_FOLDER_KEY = "spark.checkpoint.dir"
_LOCAL_FOLDER_ENV_VAR = "JOBTALLY_LOCAL_SCRATCH"


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named in ``spark.checkpoint.dir``, made the session's checkpoint folder if it has none.

    Confidential rows are written there, so no folder is ever chosen for the user. A single-machine session
    that was started without the setting may name one in the variable ``JOBTALLY_LOCAL_SCRATCH``.
    """
    sc = spark.sparkContext
    checkpoint_dir = sc.getCheckpointDir()
    folder = spark.conf.get(SHARED_FOLDER_KEY, None) or checkpoint_dir
    if not folder and is_local_mode(spark):
        folder = os.environ.get(_LOCAL_FOLDER_ENV_VAR)
    if not folder:
        raise ValueError(
            f"set {SHARED_FOLDER_KEY} to a folder that all executors share"
        )
    if checkpoint_dir is None:
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def resolve_output_folder(spark: SparkSession, out_dir: str | None) -> str:
    """Return ``out_dir`` if given, otherwise a unique path under the shared folder."""
    return (
        out_dir.rstrip("/")
        if out_dir
        else f"{get_shared_folder(spark)}/jobtally-{uuid.uuid4().hex}"
    )


def materialize(df: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame so it can be reused without recomputation, even after executor loss."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()
