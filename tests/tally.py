"""Count the rows read by source scans."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


class ScanRowCounter:
    """Accumulate the number of rows read across all scans of the watched DataFrames."""

    def __init__(self, spark: SparkSession):
        self._seen = spark.sparkContext.accumulator(0)

    @property
    def rows(self) -> int:
        return self._seen.value

    def watch(self, df: DataFrame, column: str) -> DataFrame:
        """Return `df` with a pass-through filter that counts scanned rows.

        `column` must not be a join key, or Spark would count the other side of the join too.
        """
        accumulator = self._seen

        @F.udf("boolean", useArrow=False)
        def count_row(_) -> bool:
            accumulator.add(1)
            return True

        return df.filter(count_row(column))
