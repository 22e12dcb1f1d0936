"""Export party records to downstream systems."""

from pyspark.sql import DataFrame, SparkSession

from deedmill.jobs import job
from deedmill.sources.csv_files import read_csv, write_csv
from deedmill.sources.schemas import PARTIES
from deedmill.sources.scratch import resolve_output_folder
from deedmill.sources.store import Output
from deedmill.sources.tables import read_records


@job
def export_latest_parties(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the latest real-property parties as gzipped CSV and return the rows read back."""
    latest_parties = read_records(spark, data_dir).current().parties
    output = Output(
        resolve_output_folder(spark, output_dir) / "latest_real_parties.csv"
    )
    return read_csv(write_csv(latest_parties, output, compression="gzip"), PARTIES)
