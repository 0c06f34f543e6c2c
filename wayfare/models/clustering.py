"""Clustering of trips and of any table's rows.

Row-level clusterings keep the best of ten seeded k-means starts, run to convergence,
with clusters renumbered by their sorted centres so labels are stable. Small tables use
MLlib's k-means, all starts at once. On large ones each start has a task of its own, on the weighted
means of neighbouring rows; then all rows move the best centres until none moves. Clusterings of a handful of aggregated points
(purposes, durations) are solved exactly on the aggregated rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wayfare.executor_code import travels_with_tasks
from wayfare.models.histogram_trees import together
from wayfare.models.linear import gram_sums
from wayfare.operators.columns import ID_COLUMNS, columns_of_role, q, stack
from wayfare.operators.features import standardize
from wayfare.operators.ordering import exact_quantiles

travels_with_tasks(__name__)


#: Rows up to which each start runs on the rows themselves.
FEW_ROWS = 50_000
#: Rows that one task takes at most to move the centres of a large table on.
BORDER_ROWS = 200_000


def best_kmeans(df: DataFrame, cols: list[str], k: int, seeds=range(10), weight_col: str | None = None,
                few_rows: int = FEW_ROWS) -> np.ndarray:
    """Centres of the lowest-cost k-means clustering over ``seeds`` (MLlib has no restarts of its own).

    Each start runs until no centre moves; the tolerance only absorbs the
    rounding of sums that tasks add in different orders.
    """
    weight = F.col(weight_col) if weight_col else F.lit(1.0)
    points = df.select(*[F.col(c).cast("double").alias(f"p{i}") for i, c in enumerate(cols)],
                       weight.cast("double").alias("w")).cache()
    if points.count() > few_rows:
        near = settled_starts(neighbour_means(points, len(cols), few_rows), k, seeds)
        # Starts that came to the same centres need only one of them to go on.
        apart = {tuple(np.round(c[np.lexsort(c.T[::-1])], 1).ravel()): c for _, c in near}
        found = settled(points, list(apart.values()))
    else:
        v = VectorAssembler(inputCols=[f"p{i}" for i in range(len(cols))], outputCol="_features").transform(points).cache()

        def one(seed: int) -> tuple[float, np.ndarray]:
            km = KMeans(k=k, seed=seed, maxIter=2**31 - 1, tol=1e-9, featuresCol="_features",
                        predictionCol="_cluster")
            model = (km.setWeightCol("w") if weight_col else km).fit(v)
            return model.summary.trainingCost, np.array(model.clusterCenters())

        found = together(df.sparkSession, [partial(one, seed) for seed in seeds])
        v.unpersist()
    points.unpersist()
    return min(found, key=lambda f: f[0])[1]


def spread_centres(x: np.ndarray, w: np.ndarray, k: int, seed: int) -> np.ndarray:
    """``k`` first centres among the points ``x``, each drawn by weight and squared distance from those before.

    There are fewer if there are fewer different points.
    """
    rnd = np.random.default_rng(seed)
    centres, away = [], np.ones(len(x))
    while len(centres) < k and (w * away).any():
        centres.append(x[rnd.choice(len(x), p=w * away / (w * away).sum())])
        nearest = ((x - centres[-1]) ** 2).sum(axis=1)
        away = nearest if len(centres) == 1 else np.minimum(away, nearest)
    return np.array(centres)


def distances(values: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Squared distances (centres x points) of ``values`` (inputs x points)."""
    return np.array([((values - c[:, None]) ** 2).sum(axis=0) for c in centres])


def moved_centres(values: np.ndarray, w: np.ndarray, centres: np.ndarray, held: np.ndarray | float = 0.0,
                  reach: float = np.inf) -> np.ndarray:
    """Move ``centres`` to the means of their nearest points until none moves, or one has gone further than ``reach``.

    ``held`` are weighted sums and weights of further points that stay with their centre.
    """
    each, now = np.vstack([values * w, w]).T, centres
    while True:
        own = distances(values, now).argmin(axis=0)
        sums = (own == np.arange(len(now))[:, None]).astype(float) @ each + held
        moved = np.where(sums[:, -1:] > 0, sums[:, :-1] / np.where(sums[:, -1:] > 0, sums[:, -1:], 1), now)
        if np.sqrt(((moved - centres) ** 2).sum(axis=1)).max() > reach:
            return now
        if not np.sqrt(((moved - now) ** 2).sum(axis=1)).max() > 1e-9:
            return moved
        now = moved


def settled_starts(points: DataFrame, k: int, seeds) -> list[tuple[float, np.ndarray]]:
    """Costs and centres of k-means on few ``points`` (p0, p1, ... and weight w), with a task for each start."""
    seeds, width = list(seeds), len(points.columns) - 1

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [np.stack([c.to_numpy(zero_copy_only=False) for c in b.columns]) for b in batches if b.num_rows]
        if held:
            rows = np.concatenate(held, axis=1)
            rows = rows[:, np.lexsort(rows[::-1])]
            values, w = rows[1:-1], rows[-1]
            centres = moved_centres(values, w, spread_centres(values.T, w, k, seeds[int(rows[0, 0])]))
            yield pa.RecordBatch.from_pydict({
                "start": pa.array([int(rows[0, 0])], pa.int32()),
                "cost": pa.array([float((distances(values, centres).min(axis=0) * w).sum())]),
                "centres": pa.array([centres.ravel()], pa.list_(pa.float64()))})

    each = points.select(F.explode(F.sequence(F.lit(0), F.lit(len(seeds) - 1))).alias("start"), "*")
    found = each.repartitionById(len(seeds), "start").mapInArrow(run, "start int, cost double, centres array<double>")
    return [(r["cost"], np.array(r["centres"]).reshape(-1, width)) for r in sorted(found.collect())]


def neighbour_means(points: DataFrame, inputs: int, most: int) -> DataFrame:
    """The rows of ``points`` (p0, p1, ... and weight w) as at most ``most`` weighted means of neighbours.

    Neighbours share a cell of a grid, whose cells are merged in pairs along each input until they are few enough.
    """
    names, cells = [f"p{i}" for i in range(inputs)], [f"c{i}" for i in range(inputs)]
    sums = [F.sum("w").alias("w"), *[F.sum(n).alias(n) for n in names]]
    grid = (points.select(*[F.floor(F.col(n) * 4).alias(c) for n, c in zip(names, cells)],
                          *[(F.col(n) * F.col("w")).alias(n) for n in names], "w")
            .groupBy(*cells).agg(*sums).cache())
    held = [grid]
    while grid.count() > most:
        grid = grid.select(*[F.floor(F.col(c) / 2).alias(c) for c in cells], *names, "w").groupBy(*cells).agg(*sums).cache()
        held.append(grid)
    means = grid.select(*[(F.col(n) / F.col("w")).alias(n) for n in names], "w").coalesce(2).checkpoint(eager=True)
    for g in held:
        g.unpersist()
    return means


#: Edges of the classes in which rows are counted by how much nearer their own centre is than the next.
LEADS = np.concatenate([[0.0], np.geomspace(1e-9, 1e3, 240)])


def settled(points: DataFrame, starts: list[np.ndarray], border_rows: int = BORDER_ROWS) -> list[tuple[float, np.ndarray]]:
    """Move the centres that cost least over all rows to the means of their rows until none moves; cost and centres.

    ``starts`` have settled on the table's means before, so their costs hardly change from here on.
    A row whose own centre leads the next by more than twice the way that centres go stays where it is.
    So each pass over all rows is followed by moves that look only at the few rows with the least lead,
    for as long as that holds.
    """
    def passed(now: list[np.ndarray]) -> list[tuple[np.ndarray, np.ndarray]]:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = None
            for batch in batches:
                x = np.stack([c.to_numpy(zero_copy_only=False) for c in batch.columns])
                values, w = x[:-1], x[-1]
                each = np.vstack([values * w, w])
                part = []
                for centres in now:
                    own, nearest, lead = _nearest(values, centres)
                    member = (own == np.arange(len(centres))[:, None]).astype(float)
                    classes = np.searchsorted(LEADS, lead, side="right") - 1
                    part.append(np.concatenate([np.column_stack([member @ each.T, member @ (nearest * w)]).ravel(),
                                                np.bincount(classes, minlength=len(LEADS))]))
                total = np.array(part) if total is None else total + part
            if total is not None:
                yield pa.RecordBatch.from_pydict({"sums": pa.array([total.ravel()], pa.list_(pa.float64()))})
        parts = points.mapInArrow(run, "sums array<double>").collect()
        totals = np.sum([p["sums"] for p in parts], axis=0).reshape(len(now), -1)
        return [(t[:-len(LEADS)].reshape(len(now[0]), -1), t[-len(LEADS):]) for t in totals]

    done, moving = [], starts
    while moving:
        still, leads, sums_of = [], [], passed(moving)
        least = min([cost for cost, _ in done] + [sums[:, -1].sum() for sums, _ in sums_of])
        for centres, (sums, counts) in zip(moving, sums_of):
            if sums[:, -1].sum() > least:
                continue
            n = sums[:, -2:-1]
            moved = np.where(n > 0, sums[:, :-2] / np.where(n > 0, n, 1), centres)
            if not np.sqrt(((moved - centres) ** 2).sum(axis=1)).max() > 1e-9:
                done.append((sums[:, -1].sum(), moved))
            else:
                still.append(moved)
                # The rows' leads were taken before this move, so about as many are below the edge after it.
                leads.append(LEADS[np.searchsorted(np.cumsum(counts), border_rows, side="right")]
                             if counts.sum() > border_rows else np.inf)
        moving = moved_by_border(points, still, leads) if still else []
    return done


def _nearest(values: np.ndarray, centres: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each point's nearest centre, its squared distance, and by how much the next centre is further away."""
    away = distances(values, centres)
    own = away.argmin(axis=0)
    if len(centres) == 1:
        return own, away[0], np.full(len(own), LEADS[-1])
    at = np.arange(len(own))
    nearest = away[own, at]
    away[own, at] = np.inf
    return own, nearest, np.sqrt(away.min(axis=0)) - np.sqrt(nearest)


def moved_by_border(points: DataFrame, starts: list[np.ndarray], leads: list[float]) -> list[np.ndarray]:
    """Move each start's centres on, as long as only rows with less than its lead can change their centre.

    Those rows go to a task for each start; the others are summed where they are.
    """
    width = len(points.columns) - 1
    names = ["start", "own", *points.columns]

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [np.zeros((len(c), width + 1)) for c in starts]
        for batch in batches:
            x = np.stack([c.to_numpy(zero_copy_only=False) for c in batch.columns])
            each = np.vstack([x[:-1] * x[-1], x[-1]])
            for i, (centres, least) in enumerate(zip(starts, leads)):
                own, _, lead = _nearest(x[:-1], centres)
                near = lead <= least
                held[i] += ((own == np.arange(len(centres))[:, None]) & ~near).astype(float) @ each.T
                yield rows(i, np.full(near.sum(), -1), x[:, near])
        for i, sums in enumerate(held):
            yield rows(i, np.arange(len(sums)), sums.T)

    def rows(start: int, own: np.ndarray, x: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(np.full(len(own), start), pa.int32()), pa.array(own, pa.int32()),
                                           *map(pa.array, x)], names)

    def move(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = [np.stack([c.to_numpy(zero_copy_only=False) for c in b.columns]) for b in batches if b.num_rows]
        if parts:
            x = np.concatenate(parts, axis=1)
            start, near = int(x[0, 0]), x[1] < 0
            held = np.array([x[2:, x[1] == i].sum(axis=1) for i in range(len(starts[start]))])
            found = moved_centres(x[2:-1, near], x[-1, near], starts[start], held, leads[start] / 2)
            yield pa.RecordBatch.from_pydict({"start": pa.array([start], pa.int32()),
                                              "centres": pa.array([found.ravel()], pa.list_(pa.float64()))})

    kinds = "start int, own int, " + ", ".join(f"{c} double" for c in points.columns)
    found = (points.mapInArrow(split, kinds).repartitionById(len(starts), "start")
             .mapInArrow(move, "start int, centres array<double>").collect())
    return [np.array(r["centres"]).reshape(-1, width) for r in sorted(found)]


def in_order(centres: np.ndarray, order: list[int]) -> np.ndarray:
    """Centres by ascending coordinates ``order`` (indices into the inputs)."""
    return np.array(sorted(centres, key=lambda c: tuple(c[j] for j in order)))


def renumbered(centres: np.ndarray, df: DataFrame, cols: list[str], order: list[int], out_col: str) -> DataFrame:
    """Assign each row the number of its nearest centre, numbered in the order of :func:`in_order`."""
    away = [F.struct(sum(((F.col(c) - F.lit(float(x))) ** 2 for c, x in zip(cols, centre)), F.lit(0.0)).alias("away"),
                     F.lit(i).alias("cluster")) for i, centre in enumerate(in_order(centres, order))]
    return df.withColumn(out_col, F.array_min(F.array(*away))["cluster"])


def centres_table(centres: np.ndarray, order: list[int]) -> list[tuple]:
    return [(i, *[float(x) for x in centre]) for i, centre in enumerate(in_order(centres, order))]


def cluster_rides(trips: DataFrame, k: int = 5) -> tuple[DataFrame, DataFrame]:
    """Five clusters of rides by scaled lat, lon, hour and weekday; incomplete rides unlabelled.

    Returns (trip_id, cluster) for every trip and the centres in scaled and
    original units.
    """
    inputs = ["lat", "lon", "hour", "weekday"]
    complete = trips.filter(" AND ".join(f"{c} IS NOT NULL" for c in inputs)).select(
        "trip_id", *[F.col(c).cast("double").alias(c) for c in inputs])
    scaled = standardize(complete, inputs, suffix="_z").cache()
    zcols = [c + "_z" for c in inputs]
    model = best_kmeans(scaled, zcols, k)
    labelled = renumbered(model, scaled, zcols, [0, 1], "cluster").select("trip_id", "cluster")
    stats = complete.agg(*[a for c in inputs for a in (F.avg(c).alias(f"m_{c}"),
                                                       F.stddev_pop(c).alias(f"s_{c}"))]).first()
    rows = []
    for r in centres_table(model, [0, 1]):
        orig = [r[1 + i] * (stats[f"s_{c}"] or 0.0) + stats[f"m_{c}"] for i, c in enumerate(inputs)]
        rows.append((r[0], *r[1:], *orig))
    centres = trips.sparkSession.createDataFrame(
        rows, "cluster int, " + ", ".join(f"{c}_z double" for c in inputs) + ", "
        + ", ".join(f"{c} double" for c in inputs))
    out = trips.select("trip_id").join(labelled, "trip_id", "left")
    return out, centres


def cluster_temporal(trips: DataFrame, k: int = 4) -> tuple[DataFrame, DataFrame]:
    """Four time-of-week clusters of trips, fitted on the (hour, weekday) cells weighted by trips.

    Trips in one cell always share a cluster, and the fit runs on at most 168
    weighted points instead of every trip. Returns (cluster, weekday, trips)
    and each trip's label.
    """
    base = trips.filter(F.col("hour").isNotNull() & F.col("weekday").isNotNull())
    stats = base.agg(F.avg("hour").alias("mh"), F.stddev_pop("hour").alias("sh"),
                     F.avg("weekday").alias("mw"), F.stddev_pop("weekday").alias("sw"))
    cells = base.groupBy("hour", "weekday").agg(F.count(F.lit(1)).alias("trips")).crossJoin(stats)

    def z(c, m, s):
        return F.when(F.col(s) > 0, (F.col(c) - F.col(m)) / F.col(s)).otherwise(0.0)
    cells = cells.select("hour", "weekday", F.col("trips").cast("double").alias("w"), "trips",
                         z("hour", "mh", "sh").alias("hour_z"), z("weekday", "mw", "sw").alias("weekday_z"))
    cells = cells.cache()
    model = best_kmeans(cells, ["hour_z", "weekday_z"], min(k, cells.count()), weight_col="w")
    labelled = renumbered(model, cells, ["hour_z", "weekday_z"], [0, 1], "cluster")
    per_day = labelled.groupBy("cluster", "weekday").agg(F.sum("trips").alias("trips"))
    labels = base.select("trip_id", "hour", "weekday").join(
        F.broadcast(labelled.select("hour", "weekday", "cluster")), ["hour", "weekday"])
    return per_day, labels.select("trip_id", "cluster")


def optimal_1d_groups(values: np.ndarray, weights: np.ndarray, k: int) -> np.ndarray:
    """Exact k-group split of sorted weighted values minimising within-group squared error.

    Optimal groups are contiguous in sorted order (dynamic programming over
    prefix sums, halving the ends to search), in about m log m steps per group.
    Returns the group index of each value.
    """
    m = len(values)
    k = min(k, m)
    w = np.concatenate([[0.0], np.cumsum(weights)])
    s = np.concatenate([[0.0], np.cumsum(weights * values)])
    s2 = np.concatenate([[0.0], np.cumsum(weights * values * values)])

    def cost(i, j):  # values[i:j]
        ww = w[j] - w[i]
        return np.where(ww > 0, (s2[j] - s2[i]) - (s[j] - s[i]) ** 2 / np.where(ww > 0, ww, 1), 0.0)

    best = np.full((k + 1, m + 1), np.inf)
    arg = np.zeros((k + 1, m + 1), dtype=int)
    best[0, 0] = 0.0
    for g in range(1, k + 1):
        # The best start of a last group never moves left as its end moves right.
        spans = [(g, m, g - 1, m - 1)]
        while spans:
            first, last, low, high = spans.pop()
            if first > last:
                continue
            j = (first + last) // 2
            i = np.arange(low, min(high, j - 1) + 1)
            c = best[g - 1, i] + cost(i, j)
            t = int(np.argmin(c))
            best[g, j], arg[g, j] = c[t], i[t]
            spans += [(first, j - 1, low, int(i[t])), (j + 1, last, int(i[t]), high)]
    labels = np.zeros(m, dtype=int)
    j = m
    for g in range(k, 0, -1):
        i = arg[g, j]
        labels[i:j] = g - 1
        j = i
    return labels


def cluster_purpose_duration(trips: DataFrame, k: int = 3) -> DataFrame:
    """Purposes in three groups by mean duration (exact 1-D split), numbered by ascending mean."""
    means = (trips.filter(F.col("purpose").isNotNull() & F.col("duration_min").isNotNull())
             .groupBy("purpose").agg(F.avg("duration_min").alias("mean_duration")))
    rows = sorted(((r["purpose"], r["mean_duration"]) for r in means.collect()), key=lambda t: t[1])
    labels = optimal_1d_groups(np.array([r[1] for r in rows]), np.ones(len(rows)), k) if rows else []
    return trips.sparkSession.createDataFrame(
        [(p, float(m), int(c)) for (p, m), c in zip(rows, labels)],
        "purpose string, mean_duration double, cluster int")


def cluster_time_duration(trips: DataFrame, k: int = 4) -> DataFrame:
    """Four clusters of trips by scaled start hour and duration, numbered by centre duration.

    The fit runs on the distinct (hour, duration) cells, weighted by their trips.
    """
    base = (trips.filter(F.col("hour").isNotNull() & F.col("duration_min").isNotNull())
            .select("trip_id", F.col("hour").cast("double").alias("hour"), "duration_min"))
    scaled = standardize(base, ["hour", "duration_min"], suffix="_z").cache()
    cols = ["hour_z", "duration_min_z"]
    cells = scaled.groupBy(*cols).agg(F.count(F.lit(1)).cast("double").alias("trips"))
    model = best_kmeans(cells, cols, k, weight_col="trips")
    return renumbered(model, scaled, cols, [1, 0], "cluster").select("trip_id", "cluster")


def duration_groups(durations: DataFrame, k: int = 3) -> DataFrame:
    """Cut points of the best k-range split of durations, from their (value, count) table.

    Durations are whole minutes in practice, so the distinct values are few;
    the split runs on that aggregated table.
    """
    counts = durations.groupBy("duration_min").agg(F.count(F.lit(1)).alias("n")).orderBy("duration_min")
    pdf = counts.toPandas()
    values, weights = pdf["duration_min"].to_numpy(float), pdf["n"].to_numpy(float)
    labels = optimal_1d_groups(values, weights, k)
    lows = [float(values[labels == g].min()) for g in sorted(set(labels))]
    highs = [float(values[labels == g].max()) for g in sorted(set(labels))]
    return durations.sparkSession.createDataFrame(
        [(g, lo, hi) for g, (lo, hi) in enumerate(zip(lows, highs))], "cluster int, low double, high double")


def cluster_durations(trips: DataFrame, k: int = 3) -> DataFrame:
    """Three duration clusters under 300 minutes with mean, median, count and deviation each."""
    durations = trips.filter(F.col("duration_min") < 300).select("duration_min")
    groups = duration_groups(durations, k)
    members = durations.join(F.broadcast(groups),
                             (F.col("duration_min") >= F.col("low")) & (F.col("duration_min") <= F.col("high")))
    stats = members.groupBy("cluster").agg(F.avg("duration_min").alias("mean_duration"),
                                           F.count(F.lit(1)).alias("trip_count"),
                                           F.stddev_samp("duration_min").alias("duration_std"))
    med = exact_quantiles(members, "duration_min", [0.5], ["cluster"]).select(
        "cluster", F.col("q0").alias("median_duration"))
    return (stats.join(med, "cluster")
            .select("cluster", "mean_duration", "median_duration", "trip_count", "duration_std")
            .orderBy("cluster"))


def best_partition(points: np.ndarray, k: int, starts: int = 200, seed: int = 42) -> np.ndarray:
    """Split points into ``k`` non-empty groups with a small sum of squared distances.

    From each start, single points move between groups for as long as a move lowers
    the sum (Hartigan and Wong, 1979); the best of all starts is returned. For a
    handful of points this is the least sum there is.
    """
    n, rng = len(points), np.random.default_rng(seed)
    k = min(k, n)
    best, labels = np.inf, np.zeros(n, dtype=int)
    for _ in range(starts if k > 1 else 0):
        own = rng.permutation(np.arange(n) % k)
        size = np.bincount(own, minlength=k).astype(float)
        centre = np.array([points[own == g].mean(axis=0) for g in range(k)])
        moved = True
        while moved:
            moved = False
            for i, x in enumerate(points):
                g = own[i]
                if size[g] == 1:
                    continue
                away = ((centre - x) ** 2).sum(axis=1)
                change = away * size / (size + 1)
                change[g] = away[g] * size[g] / (size[g] - 1)
                to = int(change.argmin())
                if change[to] < change[g] - 1e-9:
                    centre[g] -= (x - centre[g]) / (size[g] - 1)
                    centre[to] += (x - centre[to]) / (size[to] + 1)
                    size[g], size[to], own[i], moved = size[g] - 1, size[to] + 1, to, True
        cost = ((points - centre[own]) ** 2).sum()
        if cost < best - 1e-9:
            best, labels = cost, own
    return labels


def cluster_purpose_profiles(matrix: DataFrame, k: int = 3) -> DataFrame:
    """Purposes grouped by their hourly trip profile (each hour standardised across purposes).

    The profile matrix has one row per purpose and at most 24 columns; they
    are split by :func:`best_partition`, however many purposes there are.
    """
    pdf = matrix.toPandas().pivot(index="purpose", columns="hour", values="trips").fillna(0.0)
    purposes = sorted(pdf.index.tolist())
    x = pdf.loc[purposes].to_numpy(float)
    sd = x.std(axis=0)
    z = np.where(sd > 0, (x - x.mean(axis=0)) / np.where(sd > 0, sd, 1), 0.0)
    order: dict[int, int] = {}
    rows = [(p, order.setdefault(int(g), len(order))) for p, g in zip(purposes, best_partition(z, k))]
    return matrix.sparkSession.createDataFrame(rows, "purpose string, cluster int")


def scaled_numeric(cleaned: DataFrame, exclude=ID_COLUMNS) -> tuple[DataFrame, list[str]]:
    """All numeric columns median-filled and standardised (population; constant gives 0)."""
    numeric = columns_of_role(cleaned, "numeric", exclude)
    long = stack(cleaned, numeric, "double").filter(F.col("value").isNotNull())
    med = {r["column_name"]: r["q0"] for r in
           exact_quantiles(long, "value", [0.5], ["column_name"]).collect()}
    names = [f"x{i + 1}" for i in range(len(numeric))]
    filled = cleaned.select(*[F.coalesce(q(c).cast("double"), F.lit(med.get(c) or 0.0)).alias(a)
                              for c, a in zip(numeric, names)])
    return standardize(filled, names, suffix="").select(*names), names


def with_segments(matrix: DataFrame, names: list[str], max_k: int = 5) -> DataFrame:
    """Add ``segment`` to a scaled matrix; its row count sets the number of segments."""
    k = min(max_k, max(2, matrix.count() // 100))
    return renumbered(best_kmeans(matrix, names, k), matrix, names, [0], "segment")


def auto_segments(cleaned: DataFrame, exclude=ID_COLUMNS, max_k: int = 5) -> DataFrame:
    """Segments of any table's rows from all numeric columns, k set by the row count."""
    matrix, names = scaled_numeric(cleaned, exclude)
    if not names or matrix.count() < 10:
        return cleaned.sparkSession.createDataFrame([], "segment int, x1 double, x2 double")
    x2 = F.col("x2") if "x2" in names else F.lit(None).cast("double")
    return with_segments(matrix.cache(), names, max_k).select("segment", "x1", x2.alias("x2"))


def with_projection(matrix: DataFrame, names: list[str]) -> DataFrame:
    """Add the first two principal components and their variance shares to a scaled matrix.

    The covariance comes from one Gram-matrix aggregation; the eigenvectors
    of the p x p matrix are found in NumPy and the projection is a column
    expression.
    """
    g, _, n = gram_sums(matrix.withColumn("_y", F.lit(0.0)), names, "_y")
    mean = g[0, 1:] / n
    values, vectors = np.linalg.eigh((g[1:, 1:] - n * np.outer(mean, mean)) / (n - 1))
    total = values.sum()
    out = matrix
    for i in (1, 2):
        v = vectors[:, -i]
        v = -v if v[np.argmax(np.abs(v))] < 0 else v
        out = out.withColumn(f"pc{i}", sum(((F.col(c) - float(m)) * float(w) for c, w, m in zip(names, v, mean)), F.lit(0.0)))
        out = out.withColumn(f"explained{i}", F.lit(float(values[-i] / total) if total else None).cast("double"))
    return out
