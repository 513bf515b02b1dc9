"""All-or-nothing outputs for jobs that change several tables.

A run writes every output into a fresh attempt folder, then records the
attempt in a one-row commit dataset.  Readers follow only the commit, so a run
that stops half-way leaves nothing visible, and a rerun finds the commit and
applies nothing twice.  Nothing is ever deleted.
"""

from __future__ import annotations

import json
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession


def read_commit(spark: SparkSession, out: str) -> dict | None:
    """The commit record of ``out``, or None when nothing was committed."""
    try:
        row = spark.read.text(f"{out}/_commit").first()
    except AnalysisException:
        return None
    return json.loads(row[0]) if row else None


def new_attempt(out: str) -> str:
    return f"{out}/attempt-{uuid.uuid4().hex}"


def write_commit(spark: SparkSession, out: str, record: dict) -> None:
    """Publish ``record`` (which names the attempt folder) as the commit of ``out``.

    A run that died while it wrote the record leaves a folder without rows, which
    counts as no commit and is written into.
    """
    if read_commit(spark, out) is not None:
        raise FileExistsError(f"{out} is already committed")
    payload = json.dumps(record, sort_keys=True)
    spark.createDataFrame([(payload,)], "value string").coalesce(1).write.mode("append").text(
        f"{out}/_commit"
    )
