"""Bronze loads from raw CSV files, as the legacy and plain-SQL routes do."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from lodgeflow.sources.csv_files import cell_census, read_csv_text
from lodgeflow.sources.lakehouse import Lakehouse
from lodgeflow.sources.raw import EMPTY_AS_NULL, EMPTY_KEPT

LOAD_REPORT = "table_name string, row_count bigint, column_count int, null_cells bigint"
LOAD_REPORT_KEEP = "table_name string, row_count bigint, column_count int, blank_cells bigint, null_cells bigint"


def load_csv_bronze(spark: SparkSession, files: dict[str, str], empty: str = EMPTY_AS_NULL) -> DataFrame:
    """Load each CSV file (plain or gzip) into its bronze table, replacing all of
    them together, and report rows, header columns and NULL (and, when blanks are
    kept, empty) cells per table. The census is observed during the write, so
    each file is read once. A missing file fails the job before anything is
    replaced."""
    lake = Lakehouse(spark)
    census = {}
    with lake.refresh() as job:
        for table, path in files.items():
            df = read_csv_text(spark, path, empty)
            nulls, blanks = cell_census(df)
            obs = Observation(f"census_{table}_{job.version}".replace("-", "_"))
            job.stage("bronze", table, df.observe(obs, F.count(F.lit(1)).alias("rows"), nulls, blanks))
            census[table] = (obs, len(df.columns))
    rows = []
    for table, (obs, ncols) in census.items():
        m = obs.get
        if empty == EMPTY_KEPT:
            rows.append((table, int(m["rows"]), ncols, int(m["blank_cells"]), int(m["null_cells"])))
        else:
            rows.append((table, int(m["rows"]), ncols, int(m["null_cells"])))
    return spark.createDataFrame(rows, LOAD_REPORT_KEEP if empty == EMPTY_KEPT else LOAD_REPORT)
