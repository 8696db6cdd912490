"""The nearest place with a known value, for places that lack it.

Places are points on the unit sphere, so neither longitude 180 nor the poles need care. Known places are sorted along a
curve that keeps neighbours together and cut into tiles of a few hundred. Each tile has a box around its points, and
every 32nd point is a scout. Tasks hold boxes and scouts only. The nearest scout on the curve shows how far a search has
to reach at most, so it visits just the tiles whose boxes begin within that reach, mostly one or two. There it is
compared with all points. No distance is too far, and only visits are shuffled, not the tiles that are ruled out.

Places count once on either side, however many rows share them.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starforge.operators.lookup import fits_broadcast
from starforge.session import run_folder, stage

EARTH_RADIUS_M = 6_371_000.0
# Of places less than this much farther away than the nearest, the first row wins.
SAME_DISTANCE_M = 0.001
# The same on the unit sphere, with room for rounding: tasks return a few places too many rather than one too few.
SAME_DISTANCE = 2 * SAME_DISTANCE_M / EARTH_RADIUS_M
TILE_POINTS = 256
SCOUT_STEP = 32
SCOUTS_BESIDE = 4  # scouts tried on either side along the curve
PAIRS_AT_ONCE = 1 << 17
PLACE = ["latitude", "longitude"]


def usable_position() -> Column:
    """Whether a row has a position: present, within range, and not the placeholder 0, 0."""
    lat, lon = F.col("latitude"), F.col("longitude")
    return F.coalesce((F.abs(lat) <= 90) & (F.abs(lon) <= 180) & ((lat != 0) | (lon != 0)), F.lit(False))


def on_sphere(latitude: str, longitude: str) -> list[Column]:
    lat, lon = F.radians(latitude), F.radians(longitude)
    return [F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat)]


def points_on_sphere(latitude: pa.Array, longitude: pa.Array) -> np.ndarray:
    """One row ``x, y, z`` for each place."""
    lat, lon = (np.radians(side.to_numpy(zero_copy_only=False)) for side in (latitude, longitude))
    return np.stack([np.cos(lat) * np.cos(lon), np.cos(lat) * np.sin(lon), np.sin(lat)], axis=1)


def curve_places(points: np.ndarray) -> np.ndarray:
    """Where points lie on a curve through space: the bits of their three axes in turns, 21 of each."""
    steps = np.clip((points + 1) / 2 * (1 << 21), 0, (1 << 21) - 1).astype("i8")
    for shift, mask in ((32, 0x1F00000000FFFF), (16, 0x1F0000FF0000FF), (8, 0x100F00F00F00F00F), (4, 0x10C30C30C30C30C3), (2, 0x1249249249249249)):
        steps = (steps | steps << shift) & mask
    return steps[:, 0] << 2 | steps[:, 1] << 1 | steps[:, 2]


def along_curve(places: DataFrame) -> DataFrame:
    """The places sorted along the curve, by many tasks."""

    def placed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            curve = curve_places(points_on_sphere(batch.column("latitude"), batch.column("longitude")))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(curve)], [*batch.schema.names, "curve"])

    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in places.schema.fields)
    return places.mapInArrow(placed, f"{schema}, curve long").orderBy("curve").drop("curve")


def tiles(known: DataFrame) -> DataFrame:
    """``latitude, longitude, source`` of the places of each tile as lists, with its box and its scouts."""

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            first = np.arange(0, batch.num_rows, TILE_POINTS)
            ends = np.r_[first, batch.num_rows].astype("i4")
            points = points_on_sphere(batch.column("latitude"), batch.column("longitude"))
            box = np.hstack([np.minimum.reduceat(points, first), np.maximum.reduceat(points, first)])
            lists = [pa.ListArray.from_arrays(ends, batch.column(c)) for c in (*PLACE, "source")]
            scouts = [points[a:b:SCOUT_STEP].ravel() for a, b in zip(ends[:-1], ends[1:])]
            yield pa.RecordBatch.from_arrays(
                [*lists, pa.array(list(box), pa.list_(pa.float64())), pa.array(scouts, pa.list_(pa.float64()))], [*PLACE, "source", "box", "scouts"]
            )

    source = known.schema["source"].dataType.simpleString()
    schema = f"latitude array<double>, longitude array<double>, source array<{source}>, box array<double>, scouts array<double>"
    return along_curve(known).mapInArrow(cut, schema).withColumn("tile", F.monotonically_increasing_id())


def visited(points: np.ndarray, reach: np.ndarray, least: np.ndarray, most: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of a point and a box that begins within the point's reach, as positions in both tables.

    Points that follow each other on the curve rule boxes out together; what is left is halved until it is small.
    """
    waiting = [(0, len(points), np.arange(len(least)))]
    while waiting:
        a, b, boxes = waiting.pop()
        lo, hi = points[a:b].min(axis=0), points[a:b].max(axis=0)
        gap = np.maximum(0, np.maximum(least[boxes] - hi, lo - most[boxes]))
        boxes = boxes[(gap**2).sum(axis=1) <= reach[a:b].max() ** 2]
        if b - a > 1 and (b - a) * len(boxes) > PAIRS_AT_ONCE:
            middle = (a + b) // 2
            waiting += [(a, middle, boxes), (middle, b, boxes)]
            continue
        own = points[a:b, None]
        ends = np.sqrt((np.maximum(own - least[boxes], most[boxes] - own) ** 2).sum(axis=2)).min(axis=1)
        begins = np.sqrt((np.maximum(0, np.maximum(least[boxes] - own, own - most[boxes])) ** 2).sum(axis=2))
        point, box = np.nonzero(begins <= np.minimum(reach[a:b], ends + SAME_DISTANCE)[:, None])
        yield point + a, boxes[box]


def visits(searches: DataFrame, stored: DataFrame) -> DataFrame:
    """``tile`` and lists of the places that search it."""
    index = stored.select("tile", "box", "scouts").orderBy("tile").toArrow()  # a few numbers for every 32 places
    flat = lambda name: index.column(name).combine_chunks().flatten().to_numpy().reshape(-1, 6 if name == "box" else 3)
    number, box, scouts = index.column("tile").to_numpy(), flat("box"), flat("scouts")
    shared = searches.sparkSession.sparkContext.broadcast((number, box, scouts))

    def visit(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, box, scouts = shared.value
        on_curve = curve_places(scouts)
        for batch in batches:
            if not batch.num_rows:
                continue
            points = points_on_sphere(batch.column("latitude"), batch.column("longitude"))
            beside = np.searchsorted(on_curve, curve_places(points))[:, None] + np.arange(-SCOUTS_BESIDE, SCOUTS_BESIDE)
            near = scouts[np.clip(beside, 0, len(scouts) - 1)]
            reach = np.sqrt(((near - points[:, None]) ** 2).sum(axis=2)).min(axis=1) + SAME_DISTANCE
            point, tile = map(np.concatenate, zip(*visited(points, reach, box[:, :3], box[:, 3:])))
            order = np.argsort(tile, kind="stable")
            point, tile = point[order], tile[order]
            first = np.flatnonzero(np.r_[True, tile[1:] != tile[:-1]])
            ends = np.r_[first, len(tile)].astype("i4")
            lists = [pa.ListArray.from_arrays(ends, batch.column(c).take(pa.array(point))) for c in PLACE]
            yield pa.RecordBatch.from_arrays([pa.array(number[tile[first]]), *lists], ["tile", "from_latitude", "from_longitude"])

    return along_curve(searches).mapInArrow(visit, "tile long, from_latitude array<double>, from_longitude array<double>")


def nearest_in_tile(met: DataFrame) -> DataFrame:
    """For each search the nearest places of a tile that it visits: several only if they are about equally near."""

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                row = {name: batch.column(name)[k].values for name in batch.schema.names}
                points = points_on_sphere(row["latitude"], row["longitude"])
                searches = points_on_sphere(row["from_latitude"], row["from_longitude"])
                step = PAIRS_AT_ONCE // TILE_POINTS
                for a in range(0, len(searches), step):
                    apart = np.sqrt(sum((searches[a : a + step, i, None] - points[:, i]) ** 2 for i in range(3)))
                    search, point = np.nonzero(apart <= apart.min(axis=1)[:, None] + SAME_DISTANCE)
                    found = [row[f"from_{c}"].take(pa.array(search + a)) for c in PLACE]
                    found += [row[c].take(pa.array(point)) for c in (*PLACE, "source")]
                    yield pa.RecordBatch.from_arrays(found, [*PLACE, "to_latitude", "to_longitude", "source"])

    source = met.schema["source"].dataType.elementType.simpleString()
    places = met.select("from_latitude", "from_longitude", *PLACE, "source")
    return places.mapInArrow(compare, f"latitude double, longitude double, to_latitude double, to_longitude double, source {source}")


def nearest_known(crashes: DataFrame, value: str, position: str = "line_no") -> DataFrame:
    """For each row without ``value``, that of the nearest row that has one.

    Returns ``line_no, value, source_line_no, distance_m`` of rows with a usable position. Rows are told apart by ``position``.
    """
    folder = run_folder(crashes.sparkSession, "nearest")
    rows = stage(crashes.where(usable_position()).select(position, *PLACE, value), f"{folder}/rows")
    first = F.min(F.struct(F.col(position).alias("row"), F.col(value).alias("value"))).alias("source")
    stored = stage(tiles(rows.where(F.col(value).isNotNull()).groupBy(*PLACE).agg(first)), f"{folder}/tiles")
    wanted = rows.where(F.col(value).isNull()).select(position, *PLACE)
    if stored.isEmpty():
        nothing = [F.lit(None).cast(rows.schema[c].dataType).alias(name) for c, name in ((value, value), (position, f"source_{position}"))]
        return wanted.select(position, *nothing, F.lit(None).cast("double").alias("distance_m")).limit(0)

    met = visits(wanted.select(*PLACE).distinct(), stored).join(stored.drop("box", "scouts"), "tile")
    near = nearest_in_tile(met)
    chord = F.sqrt(sum(((a - b) ** 2 for a, b in zip(on_sphere(*PLACE), on_sphere("to_latitude", "to_longitude"))), F.lit(0.0)))
    reached = near.select(*PLACE, "source", (2 * EARTH_RADIUS_M * F.asin(F.least(chord / 2, F.lit(1.0)))).alias("distance_m"))
    least = F.min("distance_m").over(Window.partitionBy(*PLACE))
    nearest = reached.withColumn("_least", least).where(F.col("distance_m") < F.col("_least") + SAME_DISTANCE_M)
    found = stage(nearest.groupBy(*PLACE).agg(F.min(F.struct("source", "distance_m")).alias("found")), f"{folder}/found")
    return wanted.join(F.broadcast(found) if fits_broadcast(found) else found, PLACE).select(
        position, F.col("found.source.value").alias(value), F.col("found.source.row").alias(f"source_{position}"), "found.distance_m"
    )
