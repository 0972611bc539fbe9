"""Recommenders learned from the wiki tables.

* ``author_category_recommendations`` - implicit-feedback ALS (Spark MLlib)
  over author x category edit counts; each author gets the best-scored
  categories they have not edited.
* ``category_suggestions_for_pages`` - articles with similar category sets
  (an exact prefix-filtering similarity join) vote for each other's
  categories; an article gets the categories its neighbours hold and it lacks.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.recommendation import ALS
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wikilens.config import materialize
from wikilens.operators.ranking import top_k_per_group, with_global_position
from wikilens.operators.similarity import similar_pairs
from wikilens.plans.links import ARTICLE_NAMESPACE

DEFAULT_RECOMMENDATIONS = 5
CELL_AUTHORS = 16_384  # authors and categories that one task scores against each other, at most
CELL_CATEGORIES = 131_072
FEW_AUTHORS = 2_048  # authors in a task while there are few tasks
FEW_GROUPS = 32
STEP = 512  # categories scored at once, at most


def _dense_ids(values: DataFrame, order: list[Column], id_col: str) -> DataFrame:
    """Consecutive integer ids 0..n-1 in the given total order (ALS needs ints)."""
    return with_global_position(values, order, id_col).withColumn(id_col, (F.col(id_col) - 1).cast("int"))


def _near_groups(items: np.ndarray, places: np.ndarray, size: int) -> list[np.ndarray]:
    """``places`` in groups of at most ``size`` whose items lie close together: halves along the widest axis, again and again."""
    if len(places) <= size:
        return [places]
    own = items[places]
    half = len(places) // 2
    order = np.argpartition(own[:, np.argmax(np.ptp(own, axis=0))], half)
    return _near_groups(items, places[order[:half]], size) + _near_groups(items, places[order[half:]], size)


def best_unseen(users: np.ndarray, items: np.ndarray, seen: tuple[np.ndarray, np.ndarray], k: int) -> tuple[np.ndarray, np.ndarray]:
    """Each user's ``k`` items with the highest inner product, as places and scores; place -1 marks a free rank.

    ``seen`` holds the users and items of pairs to leave out. The items with the
    longest factors are scored first, the others in groups that lie close
    together. A group's scores are at most that of its centre plus its radius
    times the user's length, so a user skips it if that is below the user's k-th best.
    """
    lengths = np.linalg.norm(items, axis=1)
    order = np.argsort(-lengths, kind="stable")
    groups = [order[:STEP], *(_near_groups(items, order[STEP:], STEP // 2) if len(order) > STEP else [])]
    groups[1:] = sorted(groups[1:], key=lambda g: -lengths[g].max())
    starts = np.cumsum([0, *map(len, groups)])
    centres = np.stack([items[g].mean(axis=0) if len(g) else np.zeros(items.shape[1]) for g in groups])
    radii = np.array([np.linalg.norm(items[g] - c, axis=1).max(initial=0) for g, c in zip(groups, centres, strict=True)])
    slack = 1e-9 * (np.linalg.norm(centres, axis=1) + radii)  # more than rounding can take away
    place = np.empty(len(order), np.int64)
    place[np.concatenate(groups)] = np.arange(len(order))
    seen_user, seen_place = seen[0], place[seen[1]]
    by_place = np.argsort(seen_place, kind="stable")
    seen_user, seen_place = seen_user[by_place], seen_place[by_place]
    scores = np.full((len(users), k), -np.inf)
    found = np.full((len(users), k), -1)
    user_lengths = np.linalg.norm(users, axis=1)
    row = np.empty(len(users), np.int64)
    for own, start, centre, radius in zip(groups, starts, centres, radii + slack, strict=False):
        active = np.flatnonzero(users @ centre + user_lengths * radius >= scores[:, -1])
        if not len(active):
            continue
        new = users[active] @ items[own].T
        row[:] = -1
        row[active] = np.arange(len(active))
        cut = slice(*np.searchsorted(seen_place, [start, start + len(own)]))
        hidden = row[seen_user[cut]]
        new[hidden[hidden >= 0], seen_place[cut][hidden >= 0] - start] = -np.inf
        better = new >= np.maximum(scores[active, -1], np.finfo(float).min)[:, None]  # leaves out the hidden ones
        many = np.flatnonzero(np.count_nonzero(better, axis=1) > k)  # all users at first, few later
        if len(many):
            better[many] &= new[many] >= np.partition(new[many], -k, axis=1)[:, -k, None]
        at, column = np.nonzero(better)  # few, ties with the k-th best included
        if not len(at):
            continue
        changed = np.unique(at)
        old, rank = np.nonzero(found[active[changed]] >= 0)
        old = changed[old]
        user = np.concatenate((at, old))
        score = np.concatenate((new[at, column], scores[active[old], rank]))
        item = np.concatenate((own[column], found[active[old], rank]))
        ranked = np.lexsort((item, -score, user))
        user, score, item = user[ranked], score[ranked], item[ranked]
        rank = np.arange(len(user)) - np.searchsorted(user, user)
        best = rank < k
        scores[active[user[best]], rank[best]] = score[best]
        found[active[user[best]], rank[best]] = item[best]
    return found, scores


def _score_all(users: DataFrame, items: DataFrame, seen: DataFrame, k: int) -> DataFrame:
    """``(uid, iid, score)``: up to ``k`` unseen items of each user from every share of the items.

    Users and items are dealt out by number, so that every group of users meets
    every share of the items in one task of bounded size.
    """
    n = users.count()
    groups = max(-(-n // CELL_AUTHORS), min(-(-n // FEW_AUTHORS), FEW_GROUPS))
    shares = -(-items.count() // CELL_CATEGORIES)

    def every(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    none = F.lit(None).cast("int")
    asked = users.select(F.col("id").alias("uid"), none.alias("iid"), "features", (F.col("id") % groups).alias("group"), every(shares).alias("share"))
    left_out = seen.select("uid", "iid", F.lit(None).cast("array<float>").alias("features"), (F.col("uid") % groups).alias("group"), (F.col("iid") % shares).alias("share"))
    offered = items.select("id", "features", (F.col("id") % shares).alias("share"), every(groups).alias("group"))

    def factors(table: pa.Table) -> np.ndarray:
        return np.stack(table.column("features").to_numpy()).astype(float)

    def meet(authors: pa.Table, categories: pa.Table) -> pa.Table:
        pairs = authors.filter(pc.is_valid(authors.column("iid")))
        authors = authors.filter(pc.is_null(authors.column("iid"))).sort_by("uid")
        categories = categories.sort_by("id")
        if not len(authors) or not len(categories):
            return pa.table({"uid": pa.array([], pa.int32()), "iid": pa.array([], pa.int32()), "score": pa.array([], pa.float64())})
        uids, iids = authors.column("uid").to_numpy(), categories.column("id").to_numpy()
        hidden = np.searchsorted(uids, pairs.column("uid").to_numpy()), np.searchsorted(iids, pairs.column("iid").to_numpy())
        places, scores = best_unseen(factors(authors), factors(categories), hidden, k)
        real = places >= 0
        return pa.table({"uid": np.repeat(uids, real.sum(1)), "iid": iids[places[real]], "score": scores[real]})

    return asked.unionByName(left_out).groupBy("group", "share").cogroup(offered.groupBy("group", "share")).applyInArrow(
        meet, "uid int, iid int, score double"
    )


def author_category_recommendations(
    lastauthor: DataFrame,
    k: int = DEFAULT_RECOMMENDATIONS,
    rank: int = 16,
    max_iter: int = 10,
    reg: float = 0.05,
    alpha: float = 4.0,
    seed: int = 7,
) -> DataFrame:
    """Up to ``k`` categories per author that the author has not edited, best first.

    Returns ``(author, category, score, position)``. Confidence grows with the
    logarithm of the edit count, so one heavy pair does not drown the rest.

    The result is exact: every category is scored for an author unless the
    lengths of their factors rule it out.
    """
    counts = (
        lastauthor.where(F.col("author").isNotNull() & F.col("category").isNotNull())
        .groupBy("author", "category")
        .agg(F.count(F.lit(1)).alias("num_edits"))
    )
    totals = counts.groupBy("category").agg(F.sum("num_edits").alias("total"))
    authors = _dense_ids(counts.select("author").distinct(), [F.col("author")], "uid")
    # The most edited category has id 0, so an id is also a place in the ranking.
    categories = _dense_ids(totals, [F.col("total").desc(), F.col("category")], "iid").drop("total")
    ratings = materialize(
        counts.join(authors, "author")
        .join(categories, "category")
        .select("uid", "iid", F.log1p("num_edits").cast("float").alias("confidence")),
        "ratings",
    )
    if ratings.isEmpty():
        return lastauthor.sparkSession.createDataFrame(
            [], "author string, category string, score double, position bigint"
        )
    model = ALS(
        rank=rank,
        maxIter=max_iter,
        regParam=reg,
        alpha=alpha,
        implicitPrefs=True,
        userCol="uid",
        itemCol="iid",
        ratingCol="confidence",
        coldStartStrategy="drop",
        seed=seed,
    ).fit(ratings)

    unseen = _score_all(model.userFactors, model.itemFactors, ratings.select("uid", "iid"), k)
    best = top_k_per_group(unseen, ["uid"], [F.col("score").desc(), F.col("iid")], k, rank_col="position")
    return best.join(authors, "uid").join(categories, "iid").select(
        "author", "category", "score", F.col("position").cast("long")
    )


def category_suggestions_for_pages(
    members: DataFrame,
    page: DataFrame,
    k: int = 3,
    threshold: float = 0.5,
) -> DataFrame:
    """Categories to add to articles, voted by articles with similar category sets.

    Neighbours are article pairs whose sets of distinct categories have
    Jaccard similarity of at least ``threshold``. A suggestion's score is the
    summed similarity of the neighbours holding it. Returns
    ``(page_id, category, score, num_neighbours, position)``, at most ``k``
    per article, best first.

    Many articles share exactly the same set (a stub category plus a
    maintenance category, say), and an identical neighbour has nothing to
    offer. So the similarity join runs over distinct sets, each weighted by
    the number of articles holding it; suggestions are computed per set and
    handed to that set's articles. No pair of articles is ever formed.
    """
    articles = page.where(
        (F.col("page_namespace") == ARTICLE_NAMESPACE) & ~F.col("page_is_redirect")
    ).select("page_id")
    memberships = (
        members.where(F.col("category").isNotNull())
        .select("page_id", "category")
        .join(articles, "page_id", "left_semi")
        .distinct()
    )
    # A category's code sorts by how many articles it has, then by title; its low half is the title's place.
    totals = memberships.groupBy("category").agg(F.count(F.lit(1)).alias("total"))
    titles = with_global_position(totals, [F.col("category")], "place").select(
        "category", F.shiftleft("total", 32).bitwiseOR(F.col("place")).alias("code")
    )
    # Each distinct category set is named by the smallest article id holding it.
    article_sets = materialize(
        memberships.join(titles, "category").groupBy("page_id").agg(F.sort_array(F.collect_list("code")).alias("elems")), "article-sets"
    )
    sets = materialize(article_sets.groupBy("elems").agg(F.min("page_id").alias("set"), F.count(F.lit(1)).alias("articles")), "category-sets")
    holders = article_sets.join(sets, "elems").select("page_id", F.col("set").alias("set_id"))
    # Scores are summed as decimals, so equal scores stay equal whatever the
    # order of summation and ties always fall to the category title.
    shared = F.size("shared")
    exact_jaccard = (shared / (F.size("x.elems") + F.size("y.elems") - shared)).cast("decimal(20,18)")

    def offer(to: str, by: str) -> Column:
        return F.struct(F.col(f"{to}.set").alias("set_id"), F.array_except(f"{by}.elems", f"{to}.elems").alias("codes"), F.col(f"{by}.articles").alias("articles"))

    offers = similar_pairs(sets, threshold).select(exact_jaccard.alias("jaccard"), F.explode(F.array(offer("x", "y"), offer("y", "x"))).alias("offer"))
    votes = (
        offers.select("offer.set_id", F.explode("offer.codes").alias("code"), "jaccard", "offer.articles")
        .groupBy("set_id", "code")
        .agg(F.sum(F.col("jaccard") * F.col("articles")).alias("exact_score"), F.sum("articles").alias("num_neighbours"))
    )
    title_place = F.col("code").bitwiseAND(F.lit(0xFFFFFFFF))
    best = top_k_per_group(votes, ["set_id"], [F.col("exact_score").desc(), title_place], k, rank_col="position").join(titles, "code")
    return holders.join(best, "set_id").select(
        "page_id",
        "category",
        F.col("exact_score").cast("double").alias("score"),
        "num_neighbours",
        F.col("position").cast("long"),
    )
