"""The time grid shared by all zones, and its chronological train/validation/test split."""

from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattyard.functions.columns import first_matching_label
from wattyard.operators.ordered import with_position
from wattyard.plans.lineage import checkpoint
from wattyard.zones.sheets import get_cell_timestamps

TRAIN_SHARE = Fraction(7, 10)
VALIDATION_SHARE = Fraction(1, 10)

# Over a century of hourly timestamps. Longer grids use distributed indexing and a shuffle join.
MAX_BROADCAST_GRID_LENGTH = 1_000_000


@dataclass(frozen=True)
class Grid:
    """An indexed time grid with chronological splits.

    ``times`` assigns each ``ts`` a zero-based ``position``. ``splits`` maps each split name to
    its range of positions.
    """

    times: DataFrame
    size: int
    splits: dict[str, range]

    @classmethod
    def of(
        cls,
        sheets: DataFrame,
        train_share: Fraction = TRAIN_SHARE,
        validation_share: Fraction = VALIDATION_SHARE,
    ) -> "Grid":
        """Build the grid from the distinct timestamps at which any volume sheet has cells.

        The test split is the remainder after the train and validation splits.
        """
        if not (
            train_share > 0
            and validation_share > 0
            and train_share + validation_share < 1
        ):
            raise ValueError(
                "the train and validation shares must be positive and leave a rest"
            )
        distinct_times = checkpoint(
            get_cell_timestamps(sheets, "volume").select("ts").distinct()
        )
        size = distinct_times.count()
        if size <= MAX_BROADCAST_GRID_LENGTH:
            sorted_times = distinct_times.agg(
                F.sort_array(F.collect_list("ts")).alias("times")
            )
            times = sorted_times.select(F.posexplode("times").alias("position", "ts"))
        else:
            times = checkpoint(with_position(distinct_times, [], ["ts"], "position"))
        validation_start = int(size * train_share)
        test_start = validation_start + int(size * validation_share)
        splits = {
            "train": range(validation_start),
            "validation": range(validation_start, test_start),
            "test": range(test_start, size),
        }
        return cls(times.select("ts", F.col("position").cast("int")), size, splits)

    def attach(self, df: DataFrame, by: str) -> DataFrame:
        """Join to the grid on ``ts`` or ``position`` to add the other, dropping unmatched rows."""
        times = (
            F.broadcast(self.times)
            if self.size <= MAX_BROADCAST_GRID_LENGTH
            else self.times
        )
        return df.join(times, by)

    def repeat(self, df: DataFrame) -> DataFrame:
        """Replicate each row of ``df`` for every grid timestamp."""
        positions = F.explode(F.sequence(F.lit(0), F.lit(self.size - 1)))
        return self.attach(df.withColumn("position", positions), by="position")

    def split(self) -> Column:
        """Return the name of the split that contains each row's ``position``."""
        position = F.col("position")
        return first_matching_label(
            {name: position < span.stop for name, span in self.splits.items()}
        )

    def within(self, split: str) -> Column:
        positions = self.splits[split]
        return F.col("position").between(positions.start, positions.stop - 1)
