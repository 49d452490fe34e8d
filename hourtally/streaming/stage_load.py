"""Loading the stage continuously: each poll lists the stage and loads new file versions.

The ledger of loaded versions is the checkpoint: a restarted loader lists the
stage again and loads only versions without a LOADED record, so no version is
loaded twice and none is missed.  Each poll reads only files that are new or
changed since the ledger last saw them.  File versions are identified by content
fingerprint, so a path rewritten with new content is a new version even under
the same name.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession

from hourtally.plans.publish import ensure_rollup_table, load_staged_files, read_ledger
from hourtally.schemas import ROLLUP_TABLE
from hourtally.sources.stage import changed_files_manifest


def poll_stage_once(spark: SparkSession, stage_root: str, ledger_root: str, table: str = ROLLUP_TABLE) -> DataFrame:
    """List the stage, load every new good version, skip bad ones; return the per-file report.

    Files already handled (same path, size and modification time in the
    ledger) are not read again; only new or changed files are fingerprinted.
    """
    ensure_rollup_table(spark, table)
    manifest = changed_files_manifest(spark, stage_root, read_ledger(spark, ledger_root))
    return load_staged_files(spark, manifest, table, ledger_root)


def continuous_stage_load(spark: SparkSession, stage_root: str, ledger_root: str, table: str = ROLLUP_TABLE,
                          poll_seconds: float = 60.0, max_polls: int | None = None) -> None:
    """Poll the stage every ``poll_seconds`` and load what is new (forever unless ``max_polls``)."""
    polls = 0
    while max_polls is None or polls < max_polls:
        poll_stage_once(spark, stage_root, ledger_root, table).count()
        polls += 1
        if max_polls is None or polls < max_polls:
            time.sleep(poll_seconds)
