"""Cutting a plan's lineage with files that every executor can read."""

from __future__ import annotations

import re
import tempfile

from pyspark.sql import DataFrame


def materialized(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the shared checkpoint folder.

    Later steps read the files, so a lost executor costs no recomputation. The folder is the one
    the session names in ``spark.checkpoint.dir``. Where none is named, a session on one machine gets
    a temporary one; on a cluster, whose machines wouldn't share it, that is an error.
    """
    context = df.sparkSession.sparkContext
    if context.getCheckpointDir() is None:
        configured = df.sparkSession.conf.get("spark.checkpoint.dir", None)
        if not configured and not re.fullmatch(r"local(\[[^]]*])?", context.master):
            raise RuntimeError("set spark.checkpoint.dir to a folder that all machines share")
        context.setCheckpointDir(configured or tempfile.mkdtemp(prefix="tripline-lineage-"))
    return df.checkpoint()
