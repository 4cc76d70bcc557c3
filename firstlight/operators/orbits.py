"""Comparing orbits: k-means clusters, orbit-class prediction and pairs of similar orbits."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import Pipeline
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import IndexToString, StringIndexer, VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firstlight.functions.catalog import catalog_key
from firstlight.operators.ephemeris import orbit_axes

# Starting centres (a, e, sin i) of the inner-belt clustering, numbered 0-5.
INNER_BELT_CENTRES = [
    (1.9, 0.15, 0.15),
    (2.3, 0.15, 0.15),
    (2.7, 0.15, 0.15),
    (3.1, 0.15, 0.15),
    (3.5, 0.15, 0.15),
    (3.9, 0.15, 0.15),
]


def element_points(catalog: DataFrame, max_a: float = 6.0) -> DataFrame:
    """Points ``a, e, s`` (s = sine of the inclination) of records with ``a < max_a``."""
    return catalog.where(
        F.col("a").isNotNull() & F.col("e").isNotNull() & F.col("i").isNotNull() & (F.col("a") < max_a)
    ).select("a", "e", F.sin(F.radians("i")).alias("s"))


def _distances(centres: Sequence[tuple[float, float, float]], prefix: str) -> list[Column]:
    """Squared distances of ``a, e, s`` to each centre, as columns ``<prefix><j>``."""
    return [
        ((F.col("a") - c[0]) ** 2 + (F.col("e") - c[1]) ** 2 + (F.col("s") - c[2]) ** 2).alias(f"{prefix}{j}")
        for j, c in enumerate(centres)
    ]


def _nearest(k: int, prefix: str) -> Column:
    """Index of the nearest centre from distance columns, ties to the lower index."""
    best = F.least(*[F.col(f"{prefix}{j}") for j in range(k)])
    pick = F.when(F.col(f"{prefix}0") == best, F.lit(0))
    for j in range(1, k):
        pick = pick.when(F.col(f"{prefix}{j}") == best, F.lit(j))
    return pick


@dataclass(frozen=True)
class Clustering:
    centres: list[tuple[float, float, float]]
    members: list[int]
    rounds: int


def kmeans(
    points: DataFrame,
    centres: Sequence[tuple[float, float, float]] = INNER_BELT_CENTRES,
    max_rounds: int = 100,
) -> Clustering:
    """Lloyd's k-means from fixed starting centres over columns ``a, e, s``.

    Each round is one distributed aggregate: every point is assigned to its
    nearest centre by a built-in expression (the centres are k literals),
    then per-cluster sums and counts are combined as one global aggregate
    with partial aggregation in every task. One row of 4k sums reaches the
    driver per round. The same pass also counts points
    whose assignment moved since the previous centres, and the loop stops
    when none did. A centre without points stays where it is.
    """
    cur = [tuple(c) for c in centres]
    k = len(cur)
    prev: list[tuple[float, float, float]] | None = None
    members = [0] * k
    for rnd in range(1, max_rounds + 1):
        # Distances are projected once, so each nearest-centre test stays linear in k.
        dists = points.select("a", "e", "s", *_distances(cur, "d"), *(_distances(prev, "p") if prev else []))
        moved = (_nearest(k, "d") != _nearest(k, "p")).cast("int") if prev is not None else F.lit(1)
        # One global aggregate of per-cluster sums: k is small, so no keyed shuffle is needed.
        labelled = dists.select(_nearest(k, "d").alias("k"), "a", "e", "s", moved.alias("moved"))
        sums = []
        for j in range(k):
            hit = F.col("k") == j
            sums += [
                F.sum(hit.cast("long")).alias(f"n{j}"),
                F.sum(F.when(hit, F.col("a"))).alias(f"a{j}"),
                F.sum(F.when(hit, F.col("e"))).alias(f"e{j}"),
                F.sum(F.when(hit, F.col("s"))).alias(f"s{j}"),
            ]
        row = labelled.agg(*sums, F.sum("moved").alias("moved")).first()
        members = [int(row[f"n{j}"] or 0) for j in range(k)]
        if prev is not None and int(row["moved"] or 0) == 0:
            return Clustering(centres=list(cur), members=members, rounds=rnd)
        new = []
        for j, c in enumerate(cur):
            n = members[j]
            new.append((row[f"a{j}"] / n, row[f"e{j}"] / n, row[f"s{j}"] / n) if n else c)
        prev, cur = cur, new
    return Clustering(centres=list(cur), members=members, rounds=max_rounds)


def clusters_frame(spark, clustering: Clustering) -> DataFrame:
    """The clustering as rows ``cluster, a, e, s, members``."""
    rows = [
        (k, float(c[0]), float(c[1]), float(c[2]), int(m))
        for k, (c, m) in enumerate(zip(clustering.centres, clustering.members))
    ]
    return spark.createDataFrame(rows, "cluster INT, a DOUBLE, e DOUBLE, s DOUBLE, members BIGINT")


def orbit_features(catalog: DataFrame) -> DataFrame:
    """Features from a, e, i: also perihelion q = a(1-e) and aphelion Q = a(1+e)."""
    return catalog.withColumn("perihelion", F.col("a") * (1 - F.col("e"))).withColumn(
        "aphelion", F.col("a") * (1 + F.col("e"))
    )


FEATURES = ["a", "e", "i", "perihelion", "aphelion"]


@dataclass(frozen=True)
class OrbitClassifier:
    """Predictions for unlabeled records and the held-out accuracy of the model."""

    predictions: DataFrame
    holdout_accuracy: float
    holdout_rows: int


def classify_orbit_types(catalog: DataFrame, holdout: float = 0.2, seed: int = 7) -> OrbitClassifier:
    """Learn ``Orbit_type`` from the elements and predict it where it is missing.

    Labeled records (type and elements present) are split at random: the
    model (a random forest, distributed by Spark ML) trains on the rest and
    is scored on the held-out share. Every record with a null type and
    non-null elements gets exactly one prediction, one of the labels seen
    in training. Without labeled records there is nothing to learn and no
    prediction.
    """
    has_elements = F.col("a").isNotNull() & F.col("e").isNotNull() & F.col("i").isNotNull()
    data = orbit_features(catalog.withColumn("id", catalog_key()))
    labeled = data.where(has_elements & F.col("Orbit_type").isNotNull())
    unlabeled = data.where(has_elements & F.col("Orbit_type").isNull())
    train, test = labeled.randomSplit([1.0 - holdout, holdout], seed=seed)
    if train.isEmpty():
        none = unlabeled.select("id", "a", "e", "i", F.col("Orbit_type").alias("predicted")).limit(0)
        return OrbitClassifier(predictions=none, holdout_accuracy=math.nan, holdout_rows=0)

    indexer = StringIndexer(inputCol="Orbit_type", outputCol="label", handleInvalid="keep")
    assembler = VectorAssembler(inputCols=FEATURES, outputCol="features")
    forest = RandomForestClassifier(
        labelCol="label", featuresCol="features", numTrees=40, maxDepth=12, seed=seed
    )
    model = Pipeline(stages=[indexer, assembler, forest]).fit(train)
    labels = model.stages[0].labels
    to_text = IndexToString(inputCol="prediction", outputCol="predicted", labels=labels)

    scored = to_text.transform(model.transform(test))
    agg = scored.agg(
        F.count(F.lit(1)).alias("n"), F.sum((F.col("predicted") == F.col("Orbit_type")).cast("long")).alias("hits")
    ).first()
    n = int(agg["n"])
    accuracy = float(agg["hits"]) / n if n else math.nan

    predicted = to_text.transform(model.transform(unlabeled)).select("id", "a", "e", "i", "predicted")
    return OrbitClassifier(predictions=predicted, holdout_accuracy=accuracy, holdout_rows=n)


# Two orbits this close are nearly the same; the unit is the square root of an au.
SIMILAR_ORBITS = 0.05
_ORBIT_VECTORS = ["ux", "uy", "uz", "vx", "vy", "vz"]
# The sixth coordinate varies least, so cells along it would cost more copies than they save comparisons.
_CELL_AXES = _ORBIT_VECTORS[:5]


def orbit_vectors(catalog: DataFrame) -> DataFrame:
    """``id`` and six coordinates of each distinct closed orbit.

    With ``p = a (1 - e^2)``, ``u`` has length ``sqrt(p)`` and is normal to the
    orbital plane; ``v`` has length ``e sqrt(p)`` and points to the perihelion.
    Records without a key or with a null element are left out.
    """
    a, e, i, node = F.col("a"), F.col("e"), F.radians("i"), F.radians("Node")
    size = F.sqrt(a * (1 - e * e))
    normal = F.sin(i) * F.sin(node), -F.sin(i) * F.cos(node), F.cos(i)
    perihelion = orbit_axes()[0]
    vectors = [size * c for c in normal] + [e * size * c for c in perihelion]
    keyed = catalog.withColumn("id", catalog_key()).where(F.col("id").isNotNull() & (a > 0) & (e >= 0) & (e < 1))
    out = keyed.select("id", *(c.alias(n) for c, n in zip(vectors, _ORBIT_VECTORS, strict=True)))
    return out.dropna().distinct()


def similar_orbits(catalog: DataFrame, limit: float = SIMILAR_ORBITS) -> DataFrame:
    """``id_a, id_b, distance`` of all pairs of objects with records at most ``limit`` apart.

    The six-dimensional space is cut into cells twice as wide as the limit.
    Each orbit stands in its own cell, and once more in each cell that reaches
    within the limit and comes after its own in cell order. Each pair therefore
    meets exactly once, in an equi-join on the cell. The second side has many
    more rows than the catalog, which no estimate foresees; both sides are
    sorted and merged, so neither has to fit in memory, and adaptive execution
    splits full cells over several tasks.
    """
    points = orbit_vectors(catalog)

    def cell(c: Column) -> Column:
        return F.floor(c / (2 * limit)).cast("int")

    own = F.array(*(cell(F.col(n)) for n in _CELL_AXES))
    home = points.withColumn("cell", F.xxhash64(own))
    reach = points
    for n in _CELL_AXES:
        low, high = cell(F.col(n) - limit), cell(F.col(n) + limit)
        reach = reach.withColumn(f"c_{n}", F.explode(F.array_distinct(F.array(low, high))))
    reached = F.array(*(F.col(f"c_{n}") for n in _CELL_AXES))
    reach = reach.where(reached >= own).select(
        F.xxhash64(reached).alias("cell"),
        (reached == own).alias("at_home"),
        F.col("id").alias("other"),
        *(F.col(n).alias(f"a_{n}") for n in _ORBIT_VECTORS),
    )
    squares = [(F.col(n) - F.col(f"a_{n}")) * (F.col(n) - F.col(f"a_{n}")) for n in _ORBIT_VECTORS]
    distance = F.sqrt(sum(squares[1:], squares[0]))
    # Two orbits of one cell would meet twice.
    once = F.when(F.col("at_home"), F.col("other") < F.col("id")).otherwise(F.col("other") != F.col("id"))
    near = reach.join(home.hint("merge"), (reach["cell"] == home["cell"]) & once & (distance <= limit))
    pair = F.least("id", "other").alias("id_a"), F.greatest("id", "other").alias("id_b")
    return near.groupBy(*pair).agg(F.min(distance).alias("distance"))
