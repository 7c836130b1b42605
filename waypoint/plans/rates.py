"""Fair daily rates for rental listings, estimated from what other listings cost.

The logarithm of the rate is fitted by least squares to the vehicle's age, rating, trips and reviews, and to what listings of the
same make, model, body type, fuel, city and state cost on average. Listings are dealt to folds. One aggregation sums the cross-products of
all columns per fold, which gives the equations of every fold's model: each listing is priced by a model that learned from the other folds,
so that an owner's own price does not confirm itself.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waypoint.functions.numbers import to_double, trunc_int
from waypoint.plans.rentals import clean_states, header_rename_plan
from waypoint.schemas import RENTAL_RENAMES

FOLDS = 5
#: A group's mean counts as if so many listings at the overall mean belonged to it.
PRIOR_LISTINGS = 5
#: What listings are grouped by; each group's mean rate is a column of the fit.
GROUPS = {"make": ["make"], "model": ["make", "model"], "type": ["type"], "fuel": ["fuel_type"], "city": ["city", "state_name"], "state": ["state_name"]}
#: Up to so many groups, their means are sent to every task, so that no task gets all listings of a common make or state.
SENT_GROUPS = 1_000_000
#: Years and ratings are measured from here, which keeps the sums small.
_YEAR, _RATING = 2015, 5
#: Holds the weights of group means near 0 where the groups' means hardly differ.
_RIDGE = 1e-3


def priced_listings(raw: DataFrame, states: DataFrame) -> DataFrame:
    """One row per raw listing with typed columns, the name of its state, its fold and log_rate (NULL without a rate above 0).

    Texts are compared in lower case. A listing sent twice is in one fold both times.
    """
    short = raw.toDF(*header_rename_plan(raw.columns, RENTAL_RENAMES))
    names = clean_states(states).groupBy("state_abbr").agg(F.min("official_name_state").alias("state_name"))
    rate = to_double("rate_daily")
    typed = short.select(
        trunc_int("owner_id").alias("owner_id"), trunc_int("car_year").alias("year"), to_double("rating").alias("rating"),
        *[F.greatest(trunc_int(c), F.lit(0)).alias(c) for c in ("renter_trips_taken", "review_count")],
        *[F.lower(c).alias(c) for c in ("make", "model", "type", "fuel_type", "city", "state")],
        F.when(rate > 0, rate).alias("rate_daily"),
    )
    named = typed.join(names, typed["state"] == names["state_abbr"], "left").drop("state", "state_abbr")
    fold = F.pmod(F.xxhash64("owner_id", "make", "model", "year", "city"), F.lit(FOLDS)).cast("int")
    return named.withColumns({"fold": fold, "log_rate": F.log("rate_daily")})


def _outside(fold: int, value: Column) -> Column:
    return F.sum(F.when(F.col("fold") != fold, value))


def add_group_means(listings: DataFrame) -> DataFrame:
    """Add mean_<group>, the mean log_rate of the group's listings in other folds, drawn to the mean of all, and mean_all.

    Every group's means come from the listings themselves, not from those that other means were joined to.
    """
    counted = F.col("log_rate").isNotNull().cast("int")
    # A missing value is a group of its own.
    keys = {group: F.to_json(F.struct(*columns)) for group, columns in GROUPS.items()}
    overall = [(_outside(k, F.col("log_rate")) / _outside(k, counted)).alias(str(k)) for k in range(FOLDS)]
    found = listings.agg(*overall, *[F.approx_count_distinct(key).alias(group) for group, key in keys.items()]).first()
    of_fold = lambda values: F.element_at(values, F.col("fold") + 1)
    every = [F.lit(found[str(k)]).cast("double") for k in range(FOLDS)]
    means = [
        (F.coalesce(_outside(k, F.col("log_rate")), F.lit(0.0)) + PRIOR_LISTINGS * every[k]) / (F.coalesce(_outside(k, counted), F.lit(0)) + PRIOR_LISTINGS)
        for k in range(FOLDS)
    ]
    priced = listings
    for group, key in keys.items():
        known = listings.select(key.alias("key"), "fold", "log_rate").groupBy("key").agg(F.array(*means).alias("means"))
        if found[group] <= SENT_GROUPS:
            known = F.broadcast(known)
        priced = priced.withColumn("key", key).join(known, "key", "left").withColumn(f"mean_{group}", of_fold(F.col("means"))).drop("key", "means")
    return priced.withColumn("mean_all", of_fold(F.array(*every)))


def _terms() -> list[Column]:
    """The columns of the fit. Missing figures count as usual ones, with a term that says so."""
    age = F.coalesce((F.col("year") - _YEAR) / 10, F.lit(0.0))
    missing = lambda name: F.col(name).isNull().cast("double")
    logs = [F.log1p(F.coalesce(F.col(c), F.lit(0)).cast("double")) for c in ("renter_trips_taken", "review_count")]
    means = [F.coalesce(F.col(f"mean_{group}") - F.col("mean_all"), F.lit(0.0)) for group in GROUPS]
    return [F.lit(1.0), age, age * age, missing("year"), F.coalesce(F.col("rating") - _RATING, F.lit(0.0)), missing("rating"), *logs, *means]


def fit_folds(listings: DataFrame) -> list[list[float] | None]:
    """For each fold the weights of `_terms`, learned from the other folds; None where those have no rates."""
    terms = _terms()
    size = len(terms)
    named = listings.filter("log_rate is not null").select("fold", *[t.alias(f"x{i}") for i, t in enumerate([*terms, F.col("log_rate")])])
    pairs = [(i, j) for i in range(size + 1) for j in range(i, size + 1)]
    sums = np.zeros((FOLDS, size + 1, size + 1))
    for row in named.groupBy("fold").agg(*[F.sum(F.col(f"x{i}") * F.col(f"x{j}")) for i, j in pairs]).collect():
        for (i, j), total in zip(pairs, row[1:]):
            sums[row["fold"], i, j] = sums[row["fold"], j, i] = total or 0.0
    ridge = _RIDGE * np.diag([0.0] + [1.0] * (size - 1))
    weights = []
    for fold in range(FOLDS):
        others = np.delete(sums, fold, axis=0).sum(axis=0)
        count = others[0, 0]
        weights.append(np.linalg.solve(others[:size, :size] + ridge * count, others[:size, size]).tolist() if count else None)
    return weights


def rental_rate_estimate(raw: DataFrame, states: DataFrame) -> DataFrame:
    """Each raw listing with fair_rate, the daily rate that others suggest, and above_fair, the share by which it asks more.

    model_rate is the plain average of its make and model, to compare with. Listings without a rate of their own are priced too. All three
    are NULL where no other listing has a rate.
    """
    listings = add_group_means(priced_listings(raw, states))
    weights = F.array(*[F.lit(w).cast("array<double>") for w in fit_folds(listings)])
    own = F.element_at(weights, F.col("fold") + 1)
    log_fair = sum((F.get(own, F.lit(i)) * term for i, term in enumerate(_terms())), F.lit(0.0))
    priced = listings.withColumn("fair_rate", F.round(F.exp(log_fair), 2))
    return priced.select(
        "owner_id", "make", "model", "year", "type", "fuel_type", "city", "state_name", "rate_daily", "fair_rate",
        F.round(F.try_divide(F.col("rate_daily"), F.col("fair_rate")) - 1, 4).alias("above_fair"), F.round(F.exp("mean_model"), 2).alias("model_rate"),
    )


def estimate_errors(estimates: DataFrame) -> DataFrame:
    """How far estimates are from the rates asked, as the mean difference of logarithms: fair_error, model_error and the listings measured."""
    off = lambda name: F.avg(F.abs(F.log(name) - F.log("rate_daily")))
    known = estimates.filter("rate_daily is not null and fair_rate > 0")
    return known.agg(off("fair_rate").alias("fair_error"), off("model_rate").alias("model_error"), F.count(F.lit(1)).alias("listings"))
