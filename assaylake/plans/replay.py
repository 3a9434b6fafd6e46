"""Recover sales rejected only because of locale-specific point-of-sale formatting."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from assaylake.feeds import SALES
from assaylake.plans.lake import Lake
from assaylake.scratch import materialize

# Full-match regex and replacement per column, for values such as 14/03/2026 and 12,50.
LOCALE_REPAIRS = {
    "sale_date": (r"\A(\d\d)/(\d\d)/(\d{4})\z", "$3-$2-$1"),
    "price": (r"\A(\d+),(\d\d?)\z", "$1.$2"),
}


def recover_sales(rejects: DataFrame) -> DataFrame:
    """Return quarantined sales that are valid after repair, listing fixed columns in `repaired`."""
    repairs = {
        name: F.regexp_replace(name, *repair) for name, repair in LOCALE_REPAIRS.items()
    }
    repaired_columns = F.concat_ws(
        ",",
        *(F.when(new_value != F.col(name), name) for name, new_value in repairs.items())
    )
    candidates = rejects.withColumns({**repairs, "repaired": repaired_columns})
    return SALES.valid(candidates, keep=["source_file", "batch_id", "repaired"])


def replay_quarantine(lake: Lake) -> DataFrame:
    """Move recoverable sales of the current batches from quarantine to silver, and return them.

    Silver is written first, and only missing rows are appended. A failure between the two
    writes therefore loses no data, and a retry completes the move without creating duplicates.
    """
    silver = lake.silver(SALES)
    quarantine = lake.quarantine(SALES)
    quarantine.finish_rewrite()
    rejects = lake.current_rejects(SALES)
    recovered = materialize(recover_sales(rejects))
    batch_ids = quarantine.partitions_of(recovered)
    if batch_ids:
        already_replayed = silver.read().join(recovered, "line_id", "left_semi")
        silver.append(recovered.join(already_replayed, "line_id", "left_anti"))
        affected_rejects = rejects.filter(F.col("batch_id").isin(batch_ids))
        remaining = affected_rejects.join(
            recovered, ["batch_id", "line_id"], "left_anti"
        )
        quarantine.rewrite_partitions(remaining, covering=batch_ids)
    return recovered.drop("source_file", "batch_id")
