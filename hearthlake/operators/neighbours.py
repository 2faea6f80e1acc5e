"""Exact radius and nearest-neighbour searches using equi-joins on grid cells or bounding boxes."""

import sys
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count_if,
    explode,
    expr,
    floor,
    get,
    inline,
    lag,
    least,
    lit,
    sequence,
    sort_array,
    spark_partition_id,
    sqrt,
    struct,
    transform,
    when,
    xxhash64,
)

from hearthlake.functions.measures import clamp
from hearthlake.operators.joins import broadcast_if_small, null_safe_join
from hearthlake.operators.ranking import top_n_per_group
from hearthlake.session import materialize

# R-tree node capacity: the maximum number of points or child boxes per bounding box.
BOX_SIZE = 16
# Z-order coordinate resolution, as a power of 2. Affects performance only.
_FINEST_LEVEL = -24
# This offset has alternating bits, so it shifts the curve's discontinuities at every scale.
_CURVE_SHIFT = 1024 / 3
# Pads the search radius for floating-point error, so that ties on the boundary are not lost.
_DISTANCE_TOLERANCE = 1e-9


def grid_cell_key(coords: Sequence[Column], cell_size: Column | float) -> Column:
    """Return the key of the grid cell containing a point. `cell_size` is the edge length."""
    return xxhash64(lit(cell_size), *(floor(coord / cell_size) for coord in coords))


def explode_cells_in_radius(
    df: DataFrame,
    coords: Sequence[Column],
    radius: Column | float,
    cell_size: Column | float,
) -> DataFrame:
    """Explode each row into one row per grid `cell` within `radius` of its point on all axes.

    Joining on `grid_cell_key` then matches each point in the radius exactly once, plus some false
    positives. If `cell_size` is at least twice the radius, a row covers at most two cells per axis.
    """
    index_cols = [f"cell_{dim}" for dim in range(len(coords))]
    for index_col, coord in zip(index_cols, coords):
        cell_range = sequence(
            floor((coord - radius) / cell_size), floor((coord + radius) / cell_size)
        )
        df = df.withColumn(index_col, explode(cell_range))
    return df.withColumn("cell", xxhash64(lit(cell_size), *index_cols)).drop(
        *index_cols
    )


def nearest_neighbours(
    df: DataFrame,
    id_col: str,
    group_cols: Sequence[str],
    coords: Sequence[Column],
    k: int,
    distance: Callable[[Column, Column], Column] | None = None,
) -> DataFrame:
    """Find each row's exact `k` nearest neighbours in its group without comparing all pairs.

    Returns the row and its neighbour as structs `own` and `other`, their `distance`, and a 1-based
    `rank` by distance and then `id_col`, which must be unique. Group keys and coordinates must be
    non-null. Distance is Euclidean by default; a custom `distance` function of the two rows must
    produce the same ordering.

    Adjacent rows on a space-filling curve give a search radius guaranteed to contain `k` other
    rows. Points are packed in curve order into an R-tree of nested bounding boxes. Each row
    traverses only the boxes within its radius, so it is compared with a few dozen points
    regardless of group size or density, and each join key matches at most one box.
    """
    pairs_df = candidate_pairs(df, id_col, group_cols, coords, k).filter(
        (col("gap") <= col("radius")) & (col(f"own.{id_col}") != col(f"other.{id_col}"))
    )
    distance_expr = distance(col("own"), col("other")) if distance else col("gap")
    pairs_df = pairs_df.select("own", "other", distance_expr.alias("distance"))
    return top_n_per_group(
        pairs_df, [f"own.{id_col}"], ["distance", f"other.{id_col}"], k
    )


def candidate_pairs(
    df: DataFrame,
    id_col: str,
    group_cols: Sequence[str],
    coords: Sequence[Column],
    k: int,
) -> DataFrame:
    """Return the candidate pairs evaluated by `nearest_neighbours`.

    The columns are `own`, `other`, their Euclidean distance `gap`, and `own`'s search `radius`.
    """
    axes = [f"axis_{dim}" for dim in range(len(coords))]
    points_df = df.select(
        *group_cols,
        struct(*df.columns).alias("own"),
        *(axis.alias(name) for axis, name in zip(coords, axes)),
    )
    points_df = materialize(
        _with_search_radius(materialize(points_df), id_col, group_cols, axes, k)
    )
    targets_df = points_df.filter("place IS NOT NULL")
    num_targets, max_position, max_partition_id = targets_df.selectExpr(
        "count(*)", "coalesce(max(place), 1)", "coalesce(max(stretch), 0)"
    ).first()

    point = struct(*axes)
    boxes_df = targets_df.select(
        *group_cols,
        (col("stretch").cast("bigint") * max_position + col("place") - 1).alias("box"),
        point.alias("low"),
        point.alias("high"),
        struct(col("own").alias("other"), point.alias("target")).alias("entry"),
    )
    tree_levels, num_entries = [], num_targets
    while (
        not tree_levels
        or BOX_SIZE ** len(tree_levels) < (max_partition_id + 1) * max_position
    ):
        boxes_df = materialize(_merge_bounding_boxes(boxes_df, group_cols, axes))
        tree_levels.append(
            broadcast_if_small(
                boxes_df.select(*group_cols, "box", "entries"), num_entries
            )
        )
        num_entries = boxes_df.count()
        boxes_df = boxes_df.withColumn("entry", struct("box", "low", "high"))

    def is_within_radius(box: Column) -> Column:
        nearest_point = [
            clamp(col(axis), box.low[axis], box.high[axis]).alias(axis) for axis in axes
        ]
        return _euclidean_distance(axes, struct(*nearest_point)) <= col("radius")

    queries_df = points_df.select(
        *group_cols, "own", *axes, "radius", expr("0L AS box")
    )
    for level_df in tree_levels[:0:-1]:
        joined_df = null_safe_join(queries_df, level_df, [*group_cols, "box"])
        child_box = explode(F.filter("entries", is_within_radius)["box"])
        queries_df = joined_df.withColumn("box", child_box).drop("entries")
    candidates_df = null_safe_join(
        queries_df, tree_levels[0], [*group_cols, "box"]
    ).select("*", inline("entries"))
    return candidates_df.select(
        "own", "other", _euclidean_distance(axes, col("target")).alias("gap"), "radius"
    )


def _merge_bounding_boxes(
    boxes_df: DataFrame, group_cols: Sequence[str], axes: Sequence[str]
) -> DataFrame:
    """Merge consecutive boxes into minimum bounding boxes, collecting each child's `entry`."""
    return boxes_df.groupBy(*group_cols, expr(f"box div {BOX_SIZE}").alias("box")).agg(
        collect_list("entry").alias("entries"),
        struct(*(F.min(f"low.{axis}").alias(axis) for axis in axes)).alias("low"),
        struct(*(F.max(f"high.{axis}").alias(axis) for axis in axes)).alias("high"),
    )


def _euclidean_distance(axes: Sequence[str], other: Column) -> Column:
    return sqrt(sum((col(axis) - other[axis]) ** 2 for axis in axes))


def _z_order_key(axes: Sequence[str]) -> list[Column]:
    """Return a point's Z-order (Morton) code as a high and a low word."""
    bits_per_axis = 63 // len(axes)

    def interleave_bits(shift: int) -> Column:
        # Parsing binary digits in base 2^d spreads them d bits apart, ready to interleave.
        spread_exprs = [
            f"shiftleft(CAST(conv(bin(shiftright(floor({axis} * {2**-_FINEST_LEVEL}), {shift})"
            f" & {2**bits_per_axis - 1}), {2 ** len(axes)}, 10) AS bigint), {dim})"
            for dim, axis in enumerate(axes)
        ]
        return expr(" | ".join(spread_exprs))

    return [interleave_bits(bits_per_axis), interleave_bits(0)]


def _with_search_radius(
    points_df: DataFrame,
    id_col: str,
    group_cols: Sequence[str],
    axes: Sequence[str],
    k: int,
) -> DataFrame:
    """Add a search `radius` that contains at least `k` other points.

    Also adds the row's partition ID (`stretch`) and its position in that partition (`place`).

    The curve is range-partitioned evenly, so a large group is spread across many tasks. Curve
    discontinuities and partition boundaries overestimate the radius; a second, shifted curve
    rarely does so at the same point. Rows with too few neighbours on both get an unbounded radius.
    """

    def refine_radius(df: DataFrame, shift: float) -> tuple[DataFrame, WindowSpec]:
        high, low = _z_order_key([f"({axis} + {shift}D)" for axis in axes])
        sort_cols = ["curve_high", "curve_low", *axes, f"own.{id_col}"]
        partitioned_df = (
            df.withColumns({"curve_high": high, "curve_low": low})
            .repartitionByRange(*group_cols, *sort_cols)
            .withColumn("stretch", spark_partition_id())
        )
        curve_window = Window.partitionBy("stretch", *group_cols).orderBy(*sort_cols)
        neighbour_window = curve_window.rowsBetween(-2 * k, 2 * k)
        neighbours_df = partitioned_df.withColumn(
            "nearby", collect_list(struct(*axes)).over(neighbour_window)
        )
        # The first sorted distance is the row's zero distance to itself.
        distances = sort_array(
            transform("nearby", lambda neighbour: _euclidean_distance(axes, neighbour))
        )
        radius = least(
            get(distances, k) * (1 + _DISTANCE_TOLERANCE) + _DISTANCE_TOLERANCE,
            "radius",
        )
        return neighbours_df.withColumn("radius", radius).drop("nearby"), curve_window

    shifted_df, _ = refine_radius(
        points_df.withColumn("radius", lit(sys.float_info.max)), _CURVE_SHIFT
    )
    refined_df, curve_window = refine_radius(shifted_df, 0.0)
    # Among rows with identical coordinates, only the k + 1 lowest IDs can be nearest neighbours.
    point = struct(*axes)
    refined_df = refined_df.withColumn(
        "is_target", ~point.eqNullSafe(lag(point, k + 1).over(curve_window))
    )
    position = when(col("is_target"), count_if("is_target").over(curve_window))
    return refined_df.select(
        *points_df.columns, "radius", "stretch", position.alias("place")
    )
