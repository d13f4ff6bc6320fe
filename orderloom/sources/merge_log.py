"""Log of silver rows replaced by merges, which marts cannot infer from the updated rows."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from orderloom.functions.dates import logical_date
from orderloom.schemas import DATE, INT, build_schema
from orderloom.sources.files import make_folder
from orderloom.sources.table import Table

_REPLACED_ROWS = build_schema(order_date=DATE, customer_id=INT, ds=DATE)


class MergeLog(Table):
    """Order dates and customer IDs of replaced rows, partitioned by the merge's logical date."""

    logged_columns = ("order_date", "customer_id")

    def __init__(self, spark: SparkSession, path: str) -> None:
        super().__init__(spark, path, _REPLACED_ROWS, ["ds"], versioned=True)

    def begin(self, day: date) -> None:
        """Record the start of a merge for ``day``, even if it will not replace any rows."""
        make_folder(self.spark, f"{self.path}/ds={day}")

    def record(self, day: date, replaced: DataFrame) -> None:
        """Log replaced rows by appending, as a rerun cannot see the rows the first run replaced."""
        self.append(
            replaced.select(*self.logged_columns, lit(day).alias("ds")).distinct()
        )

    def merged_dates(self) -> list[date]:
        """Return the last logical date of each merge, oldest first."""
        return [logical_date(name) for name in self.partitions()]

    def since(self, day: date) -> DataFrame:
        """Return the log entries on or after ``day``."""
        return self.read(
            merge_date for merge_date in self.merged_dates() if merge_date >= day
        )
