"""Best-match search over sets, such as the roads that each route used.

Similarity is the number of members in both sets divided by the number in at
least one. Comparing all pairs is avoided by an inverted index with bounds:

* Equal sets match each other; only one of them stays in the search.
* Members are ordered rarest first. The place of the first common member tells how
  many can be common at most, and so the greatest similarity the pair can have.
* Every set is first compared with the smallest set that holds each of its
  members. What it finds there is a lower bound that later candidates must beat.
* Rounds with falling thresholds look for pairs above the threshold only, for which
  the rare members are enough. A set is done when its best match lies above.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetgrid.session import new_scratch_path
from fleetgrid.sources.sinks import write_table

THRESHOLDS = (0.5, 0.15, 0.0)
ROUNDING = 1e-12


def _stored(df: DataFrame, label: str) -> DataFrame:
    return write_table(df, new_scratch_path(df.sparkSession, label))


def _twins(sets: DataFrame) -> DataFrame:
    """For sets that others equal: the smallest other id."""
    first = sets.groupBy("members").agg(F.min("id").alias("first"), F.count("*").alias("copies")).filter("copies > 1")
    rest = sets.join(first, "members").filter("id <> first")
    second = rest.groupBy("first").agg(F.min("id").alias("second"))
    return (rest.select("id", F.col("first").alias("similar_id"), "n")
            .unionByName(second.join(sets, F.col("first") == F.col("id")).select("id", F.col("second").alias("similar_id"), "n")))


def _verified(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """``id, best`` of the best pair of each id; ``best`` orders by similarity, then the smaller partner."""
    other = sets.select(F.col("id").alias("other"), F.col("members").alias("theirs"))
    shared = pairs.distinct().join(sets.select("id", "members"), "id").join(other, "other").select(
        "id", "other", F.size(F.array_intersect("members", "theirs")).alias("n_shared"),
        (F.size("members") + F.size("theirs")).alias("total"))
    return shared.groupBy("id").agg(F.max(F.struct(
        (F.col("n_shared") / (F.col("total") - F.col("n_shared"))).alias("similarity"),
        (-F.col("other")).alias("minus_other"), "n_shared")).alias("best"))


def _can_beat(bound: Column) -> Column:
    """Whether the pair of rows ``x`` and ``y``, if their common member is the first, can
    reach the bound and win against the best match so far."""
    common = F.least(F.col("x.n") - F.col("x.pos"), F.col("y.n") - F.col("y.pos"))
    most = common / (F.col("x.n") + F.col("y.n") - common)
    wins = (most > F.col("x.best.similarity") + ROUNDING) | (F.col("y.id") < -F.col("x.best.minus_other"))
    return (most >= bound - ROUNDING) & F.coalesce(wins, F.lit(True))


def most_similar(rows: DataFrame, id_col: str, member_col: str) -> DataFrame:
    """For each set the most similar other one: ``id_col, similar_id, n_shared, similarity``.

    ``rows`` has one row per set and member (repeats and nulls play no part); ids are
    whole numbers. Ties go to the smallest id. Sets that share no member with another have no row.
    """
    sets = (rows.filter(F.col(id_col).isNotNull()).groupBy(F.col(id_col).alias("id"))
            .agg(F.array_sort(F.collect_set(member_col)).alias("members")).filter(F.size("members") > 0))
    sets = _stored(sets.withColumn("n", F.size("members")), "member-sets")
    twins = _stored(_twins(sets), "equal-sets")
    one_each = sets.join(twins.filter("similar_id < id").select("id"), "id", "left_anti")

    listed = one_each.select("id", "n", F.explode("members").alias("member"))
    common = listed.groupBy("member").agg(F.count("*").alias("sets"), F.min(F.struct("n", "id")).alias("lead"))
    ranked = (listed.join(common, "member").groupBy("id", "n")
              .agg(F.array_sort(F.collect_list(F.struct("sets", "member", F.col("lead.id").alias("lead")))).alias("ranked")))
    index = _stored(ranked.select("id", "n", F.posexplode("ranked").alias("pos", "r"))
                    .filter("r.sets > 1").select("id", "n", "pos", "r.member", "r.lead"), "member-index")

    alone = index.join(twins, "id", "left_anti")
    best = _stored(_verified(alone.filter("lead <> id").select("id", F.col("lead").alias("other")), sets), "first-matches")
    done = []
    open_ids = alone.select("id").distinct()
    for threshold in THRESHOLDS:
        # A set's match must lie among its rarer members: those after them are too few to reach the bound.
        bound = F.greatest(F.coalesce("best.similarity", F.lit(0.0)), F.lit(threshold))
        left = alone.join(open_ids, "id", "left_semi").join(best, "id", "left")
        x = left.filter((F.col("n") - F.col("pos")) / F.col("n") >= bound - ROUNDING).alias("x")
        y = index.filter((F.col("n") - F.col("pos")) / F.col("n") >= threshold - ROUNDING).select("id", "n", "pos", "member").alias("y")
        bound = F.greatest(F.coalesce("x.best.similarity", F.lit(0.0)), F.lit(threshold))
        pairs = (x.join(y, (F.col("x.member") == F.col("y.member")) & (F.col("x.id") != F.col("y.id")) & _can_beat(bound))
                 .select("x.id", F.col("y.id").alias("other")))
        found = best.join(open_ids, "id", "left_semi").unionByName(_verified(pairs, sets))
        best = _stored(found.groupBy("id").agg(F.max("best").alias("best")), "best-matches")
        settled = best.filter(F.col("best.similarity") >= threshold)
        done.append(settled)
        open_ids = open_ids.join(settled, "id", "left_anti")
    matches = done[0]
    for more in done[1:]:
        matches = matches.unionByName(more)
    return (matches.select("id", (-F.col("best.minus_other")).alias("similar_id"), "best.n_shared", "best.similarity")
            .unionByName(twins.select("id", "similar_id", F.col("n").alias("n_shared"), F.lit(1.0).alias("similarity")))
            .select(F.col("id").alias(id_col), "similar_id", F.col("n_shared").cast("long").alias("n_shared"), "similarity"))
