"""Update the customer history as new extracts arrive."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from martforge.errors import ValidationFailed
from martforge.functions.dates import wall_clock
from martforge.history.replay import get_extract_times
from martforge.history.snapshot import Snapshot
from martforge.sources.schemas import CUSTOMER_EXTRACTS, CUSTOMERS
from martforge.sources.tables import Table
from martforge.streaming.job import StreamJob, is_batch_committed


@dataclass(frozen=True)
class CustomerHistory(StreamJob):
    """Merge incoming extracts into the SCD Type 2 customer history, oldest first.

    Each extract must arrive in a single micro-batch: move its completed folder into the landing
    folder, and do not limit files per batch. If more rows arrive for an extract that was already
    merged, the job fails rather than silently dropping them.
    """

    hard_deletes: bool = False
    schema = CUSTOMER_EXTRACTS

    @property
    def snapshot(self) -> Snapshot:
        return Snapshot(self.spark, self.location, hard_deletes=self.hard_deletes)

    @property
    def table(self) -> Table:
        return self.snapshot.table

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        extract_times = get_extract_times(batch_df)
        already_merged = set(extract_times).intersection(self.snapshot.merged_extracts)
        if already_merged and not is_batch_committed(self.table, batch_id):
            raise ValidationFailed(
                f"part of the extract of {min(already_merged)} landed after the rest"
            )
        for extracted_at in extract_times:
            extract_df = batch_df.filter(
                col("extracted_at") == wall_clock(extracted_at)
            )
            self.snapshot.apply(
                extract_df.select(*CUSTOMERS), extracted_at, {"batch_id": batch_id}
            )
        self.snapshot.create_if_missing(batch_df.select(*CUSTOMERS))

    def result(self) -> DataFrame:
        return self.snapshot.read().select(*CUSTOMERS, "valid_from", "valid_to")
