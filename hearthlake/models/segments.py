"""Market segmentation: cluster homes by price, size and room counts."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, lit, log, stddev_pop, struct

from hearthlake.functions.measures import is_offer_with_area
from hearthlake.operators.ranking import get_latest_listings
from hearthlake.schemas import DAY
from hearthlake.session import materialize


def home_segments(raw: DataFrame, num_segments: int = 8, seed: int = 0) -> DataFrame:
    """Assign each listing a segment using k-means on log price, log area, bedrooms and bathrooms.

    Features are standardized so that they have equal weight. Segments are numbered in ascending
    order of centroid price.
    """
    offers = raw.filter(is_offer_with_area()).dropna(subset=["bedrooms", "bathrooms"])
    homes = materialize(
        get_latest_listings(
            offers, "price", "livingarea", "bedrooms", "bathrooms"
        ).drop(DAY)
    )
    features = [log("price"), log("livingarea"), F.col("bedrooms"), F.col("bathrooms")]
    stats = homes.agg(*(struct(avg(col), stddev_pop(col)) for col in features)).first()
    scaled = [
        (col - mean) / stddev for col, (mean, stddev) in zip(features, stats) if stddev
    ]
    if not scaled:
        return homes.withColumn("segment", lit(0))

    features_df = homes.withColumn("features", array_to_vector(array(*scaled)))
    model = KMeans(k=num_segments, seed=seed, maxIter=50, tol=0.01).fit(features_df)
    centroids = [tuple(centroid) for centroid in model.clusterCenters()]
    segment_ids = lit([sorted(centroids).index(centroid) for centroid in centroids])
    segment = segment_ids[F.col("prediction")]
    return model.transform(features_df).select(*homes.columns, segment.alias("segment"))
