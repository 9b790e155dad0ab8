"""Split a feed into consecutive batches by ``received_ts``."""

from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, percentile_approx

from cartwright.functions.arrays import count_below
from cartwright.functions.times import instant
from cartwright.sources.scratch import materialize, release

DEFAULT_BATCHES = 3


class ArrivalPeriods:
    """Feed rows past a high-water mark, split into up to ``num_periods`` similarly sized batches.

    ``ends`` holds the inclusive end of each period as an ISO timestamp, and is empty if there are
    no new rows. Pass one as ``after`` to resume from that point. This assumes that the feed is
    complete up to its latest ``received_ts`` whenever it is read.
    """

    def __init__(self, feed: DataFrame, num_periods: int, after: str | None = None):
        if num_periods < 1:
            raise ValueError(f"cannot cut a feed into {num_periods} periods")
        self._rows = (
            feed if after is None else feed.filter(col("received_ts") > instant(after))
        )
        quantiles_expr = percentile_approx(
            "received_ts", [n / num_periods for n in range(1, num_periods + 1)]
        )
        quantiles, max_ts = self._rows.agg(quantiles_expr, F.max("received_ts")).first()
        self.ends = (
            [end.isoformat() for end in sorted({*quantiles[:-1], max_ts})]
            if max_ts
            else []
        )

    def batches(self) -> Iterator[tuple[DataFrame, str]]:
        """Yield the rows and end timestamp of each period, oldest first.

        Spark cannot prune row groups on a ``TIMESTAMP_NTZ`` column, so the new rows are
        materialized in a single scan to avoid rereading the feed's history each time a batch is
        used. The materialized data is released after the last batch.
        """
        if not self.ends:
            return
        period = count_below(array(*map(instant, self.ends)), col("received_ts"))
        staged_df = materialize(
            self._rows.withColumn("period", period), partition_by="period"
        )
        for index, end in enumerate(self.ends):
            yield staged_df.filter(col("period") == index).drop("period"), end
        release(staged_df)
