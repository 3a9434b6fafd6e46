"""Document DataFrame fixtures for the corpus tests."""

import pyarrow as pa
import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Names that the operators use for their intermediate and output columns.
CONFLICTING_COLUMNS = (
    "row doc key size count checksum position start length score shingles fingerprint label "
    "flips n_lines spans cuts kind stack slice piece group first cell"
).split()


@pytest.fixture(scope="session")
def cluttered():
    """Add columns whose names collide with those used by the operators."""
    return lambda df: df.withColumns(
        {name: F.lit("extra") for name in CONFLICTING_COLUMNS if name not in df.columns}
    )


@pytest.fixture(scope="session")
def documents(spark, cluttered):
    """Build a multi-partition DataFrame with conflicting columns from (doc_id, text) pairs."""

    def create_df(rows) -> DataFrame:
        schema = pa.schema([("doc_id", pa.int64()), ("text", pa.string())])
        table = pa.Table.from_pylist(
            [{"doc_id": i, "text": text} for i, text in rows], schema
        )
        return cluttered(spark.createDataFrame(table).repartition(3))

    return create_df
