"""Areas of any shape: points that lie densely together, found by neighbouring grid cells.

A point with enough others within reach is core, core points within reach of
each other belong to one area, and other points near a core point are its
border.  Cells are so small that all points of one are within reach of each
other.  A cell with enough lines is therefore core as a whole, however crowded,
and joined to itself without looking at a single pair.

Only the few lines of sparse cells are compared with the points around them.
To join cells, each sends the bounding boxes of its parts, of which it has a
limited number.  Boxes that are close or far enough as a whole decide; points
are compared only where none does.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from centrum.operators.components import connect
from centrum.operators.labels import sort_with_positions
from centrum.sources.paths import new_run_dir

#: A cell has at most this many parts in each direction.
PARTS = 16
#: Beyond it, different numbers are farther apart than any reach that makes sense.
EXACT = 1e15


def _cell(value: str, side: float) -> Column:
    """Number of the cell along one axis; each very large value has its own."""
    return F.when(F.abs(value) < EXACT, F.floor(F.col(value) / side)).otherwise(F.shiftright(F.xxhash64(value), 2))


def _around(cells: DataFrame, half: bool = False) -> DataFrame:
    """Each row once for every cell within two steps, as ``cx`` and ``cy``; ``half`` of them reach every pair once."""
    steps = [(i, j) for i in range(-2, 3) for j in range(-2, 3) if not half or (i, j) > (0, 0)]
    step = F.explode(F.array(*[F.struct(F.lit(i).alias("i"), F.lit(j).alias("j")) for i, j in steps]))
    return cells.withColumn("step", step).withColumns({"cx": F.col("cx") + F.col("step.i"), "cy": F.col("cy") + F.col("step.j")}).drop("step")


def _gap(a: Column, b: Column, far: bool) -> Column:
    """Squared least distance between two boxes, or the greatest one between their points."""

    def along(axis: str) -> Column:
        low, high = f"{axis}0", f"{axis}1"
        if far:
            return F.greatest(b[high] - a[low], a[high] - b[low])
        return F.greatest(b[low] - a[high], a[low] - b[high], F.lit(0.0))

    return along("x") * along("x") + along("y") * along("y")


def dense_areas(points: DataFrame, reach: float, least: int, key: str = "line_id") -> DataFrame:
    """(key, kind, area) of every row in ``points`` (key, x, y); ``reach`` is a squared distance.

    ``kind`` is core (at least ``least`` rows within reach, itself included),
    border (a core row within reach; it joins the area of the nearest one, ties
    the lowest) or noise (no area).  Areas are numbered from 1 by their least core key.
    """
    spark, folder = points.sparkSession, new_run_dir(points.sparkSession, "dense-areas")

    def saved(name: str, rows: DataFrame) -> DataFrame:
        rows.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    side = 0.99 * (reach / 2) ** 0.5
    places = points.groupBy("x", "y").agg(F.count("*").alias("n"), F.min(key).alias("first"))
    places = saved("places", places.select("*", _cell("x", side).alias("cx"), _cell("y", side).alias("cy"), F.monotonically_increasing_id().alias("place")))
    crowded = places.groupBy("cx", "cy").agg(F.sum("n").alias("lines")).filter(F.col("lines") >= least).select("cx", "cy")

    sparse = _around(places.join(crowded, ["cx", "cy"], "left_anti").select("cx", "cy", F.col("x").alias("x1"), F.col("y").alias("y1"), F.col("place").alias("from")))
    apart = (F.col("x") - F.col("x1")) * (F.col("x") - F.col("x1")) + (F.col("y") - F.col("y1")) * (F.col("y") - F.col("y1"))
    near = saved("near", sparse.join(places, ["cx", "cy"]).withColumn("apart", apart).filter(F.col("apart") <= reach).select("from", "place", "n", "apart"))
    enough = near.groupBy(F.col("from").alias("place")).agg(F.sum("n").alias("lines")).filter(F.col("lines") >= least).select("place")
    core = saved("core", places.join(crowded, ["cx", "cy"], "left_semi").unionByName(places.join(enough, "place", "left_semi")))

    # each cell with core points is a node, named by one of them
    part = [F.floor(F.when(F.abs(v) < EXACT, (F.col(v) / side - F.col(c)) * PARTS).otherwise(0.0)).alias(p) for v, c, p in (("x", "cx", "px"), ("y", "cy", "py"))]
    parts = core.select("*", *part)
    boxes = parts.groupBy("cx", "cy", "px", "py").agg(F.min("place").alias("place"), *[f(v).alias(f"{v}{i}") for v in "xy" for i, f in enumerate((F.min, F.max))])
    cells = saved("cells", boxes.groupBy("cx", "cy").agg(F.min("place").alias("cell"), F.collect_list(F.struct("px", "py", "x0", "x1", "y0", "y1")).alias("boxes")))
    other = cells.select("cx", "cy", F.col("cell").alias("b"), F.col("boxes").alias("others"))
    pairs = _around(cells.withColumnRenamed("cell", "a"), half=True).join(other, ["cx", "cy"])
    sure = F.exists("boxes", lambda a: F.exists("others", lambda b: _gap(a, b, far=True) <= reach))
    unsure = F.flatten(F.transform("boxes", lambda a: F.transform(F.filter("others", lambda b: _gap(a, b, far=False) <= reach), lambda b: F.struct(a.alias("p"), b.alias("q")))))
    pairs = saved("pairs", pairs.withColumn("sure", sure).select("a", "b", "sure", F.when(~F.col("sure"), unsure).alias("open")))
    own = parts.join(cells.select("cx", "cy", "cell"), ["cx", "cy"]).select("cell", "px", "py", "x", "y")
    still = pairs.select("a", "b", F.explode("open").alias("o")).select("a", "b", *[F.col(f"o.{s}.{c}").alias(f"{s}{c}") for s in "pq" for c in ("px", "py")])
    for cell, side_name, x, y in (("a", "p", "xa", "ya"), ("b", "q", "xb", "yb")):
        still = still.join(own.toDF(cell, f"{side_name}px", f"{side_name}py", x, y), [cell, f"{side_name}px", f"{side_name}py"])
    close = (F.col("xa") - F.col("xb")) * (F.col("xa") - F.col("xb")) + (F.col("ya") - F.col("yb")) * (F.col("ya") - F.col("yb")) <= reach
    joined = connect(pairs.filter("sure").select("a", "b").unionByName(still.filter(close).select("a", "b")))

    member = core.join(cells.select("cx", "cy", "cell"), ["cx", "cy"]).join(joined.withColumnRenamed("node", "cell"), "cell", "left")
    member = saved("members", member.select("place", "first", F.coalesce("component", "cell").alias("component")))
    order = sort_with_positions(member.groupBy("component").agg(F.min("first").alias("least")), "least").select(F.col("position").cast("int").alias("area"), "least")
    areas = member.groupBy("component").agg(F.min("first").alias("least")).join(order, "least")
    inside = saved("inside", member.join(areas, "component").select("place", "area"))
    border = near.join(inside, "place").groupBy("from").agg(F.min(F.struct("apart", "area")).alias("best")).select(F.col("from").alias("place"), F.col("best.area").alias("area"))
    border = border.join(inside, "place", "left_anti")
    kinds = inside.select("*", F.lit("core").alias("kind")).unionByName(border.select("*", F.lit("border").alias("kind")))
    known = places.join(kinds, "place", "left").select("x", "y", F.coalesce("kind", F.lit("noise")).alias("kind"), "area")
    return points.join(known, ["x", "y"]).select(key, "kind", "area")
