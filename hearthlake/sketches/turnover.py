"""Inventory turnover estimates based on the pairwise overlap between captures."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    explode,
    least,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union,
)

from hearthlake.functions.dates import day_array, days_between
from hearthlake.functions.measures import has_id
from hearthlake.operators.days import distinct_days
from hearthlake.schemas import DAY
from hearthlake.session import materialize

# Theta sketch with 2^14 entries: the standard error is 0.8% of the union size.
THETA_BITS = 14


def estimate_capture_overlap(raw: DataFrame) -> DataFrame:
    """Estimate the size of the intersection and union of listings for each pair of captures.

    Each capture is aggregated to one sketch first, so the self-join pairs days, not listings.
    """
    id_sketch = theta_sketch_agg("zpid", THETA_BITS)
    sketches = materialize(
        raw.filter(has_id()).groupBy(DAY).agg(id_sketch.alias("ids"))
    )
    union_size = theta_sketch_estimate(
        theta_union("earlier_ids", "later_ids", THETA_BITS)
    )
    intersection_size = theta_sketch_estimate(
        theta_intersection("earlier_ids", "later_ids")
    )
    return (
        sketches.toDF("earlier_capture", "earlier_ids")
        .withColumn("later_capture", explode(day_array(distinct_days(sketches))))
        .filter("later_capture > earlier_capture")
        .join(sketches.toDF("later_capture", "later_ids"), "later_capture")
        .select(
            "earlier_capture",
            "later_capture",
            days_between("earlier_capture", "later_capture").alias("days_apart"),
            least(intersection_size, union_size).alias("approx_shared"),
            union_size.alias("approx_either"),
        )
    )
