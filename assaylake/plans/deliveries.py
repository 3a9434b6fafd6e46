"""Incremental ingestion of branch sales files, with a manifest of every file received."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from assaylake.operators.joins import lookup_join
from assaylake.plans.lake import Lake
from assaylake.scratch import materialize
from assaylake.sources.tables import SCHEMAS

MANIFEST_SCHEMA = (
    "file_id bigint, received_at timestamp, n_bytes bigint, digest string, "
    "status string, duplicate_of bigint, run int"
)
MAX_LISTED_IDS = 100_000


class FileLanding:
    """Ingests files into bronze, deduplicating by content hash regardless of file name."""

    def __init__(self, lake: Lake):
        self.manifest = lake.table("control", "file_manifest", MANIFEST_SCHEMA, "run")
        self.files = lake.table(
            "bronze", "sales_files", f"{SCHEMAS['sales_files']}, run int", "run"
        )

    def land(self, incoming_files: DataFrame) -> None:
        """Record new files in the manifest and ingest those with new content.

        The manifest is written last. A run that fails before then is retried with the same
        run id and overwrites its partial output.
        """
        manifest_df = self.manifest.read_or_empty()
        run_id = (manifest_df.agg(F.max("run")).first()[0] or 0) + 1
        # Detect new files by id to avoid reading and hashing known files again.
        new_ids = materialize(
            incoming_files.select("file_id").join(manifest_df, "file_id", "left_anti")
        )
        if new_ids.isEmpty():
            return
        new_files = materialize(
            _extract_file_metadata(_filter_by_file_ids(incoming_files, new_ids), run_id)
        )
        entries = materialize(
            _classify_new_files(
                new_files, manifest_df.filter(F.col("status") == "landed")
            )
        )
        ids_to_ingest = entries.filter(F.col("status") == "landed").select("file_id")
        self.files.replace_partition(
            run_id, _filter_by_file_ids(incoming_files, ids_to_ingest)
        )
        self.manifest.replace_partition(run_id, entries)


def _filter_by_file_ids(files: DataFrame, file_ids: DataFrame) -> DataFrame:
    """Filter files by id using predicate pushdown, or a semi join above `MAX_LISTED_IDS` ids."""
    id_literals = [str(row.file_id) for row in file_ids.take(MAX_LISTED_IDS + 1)]
    if len(id_literals) > MAX_LISTED_IDS:
        return files.join(file_ids, "file_id", "left_semi")
    return files.filter(f"file_id IN ({', '.join(id_literals) or 'NULL'})")


def _extract_file_metadata(files: DataFrame, run_id: int) -> DataFrame:
    return files.select(
        F.lit(run_id).alias("run"),
        "file_id",
        "received_at",
        F.octet_length("content").cast("bigint").alias("n_bytes"),
        F.sha2("content", 256).alias("digest"),
    )


def _classify_new_files(new_files: DataFrame, ingested_files: DataFrame) -> DataFrame:
    """Add each new file's `status` and, for duplicates, the original's id as `duplicate_of`."""
    originals = (
        new_files.unionByName(ingested_files.select(*new_files.columns))
        .groupBy("digest")
        .agg(
            F.min(F.struct("run", "received_at", "file_id"))["file_id"].alias(
                "original"
            )
        )
    )
    status = (
        F.when(F.col("n_bytes") == 0, "empty")
        .when(F.col("original") != F.col("file_id"), "duplicate")
        .otherwise("landed")
    )
    return lookup_join(new_files, originals, ["digest"]).withColumns(
        {
            "status": status,
            "duplicate_of": F.when(status == "duplicate", F.col("original")),
        }
    )
