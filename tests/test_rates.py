"""Fair rates on made-up listings whose prices follow a rule, and on odd rows."""

import random

from waypoint.plans.rates import GROUPS, add_group_means, estimate_errors, rental_rate_estimate

COLUMNS = (
    "fuel_type string, rating string, renter_trips_taken string, review_count string, location_city string, location_country string, "
    "location_latitude string, location_longitude string, location_state string, owner_id string, rate_daily string, vehicle_make string, "
    "vehicle_model string, vehicle_type string, vehicle_year string"
)
STATES = [("CA", "California"), ("NY", "New York"), ("NY", "New York")]


def listing(owner, rate, model="m0", kind="car", year="2015", state="CA", trips="3"):
    return ("GASOLINE", "4.5", trips, "2", "town", "US", "1", "1", state, str(owner), rate, "make", model, kind, year)


def us_states(spark):
    rows = [(f"{i}", name, abbr) for i, (abbr, name) in enumerate(STATES)]
    return spark.createDataFrame(rows, "geo_point string, `official_name_state` string, `united_states_postal_service_state_abbreviation` string")


def test_estimates_follow_the_rule_of_the_prices(spark):
    """Prices depend on the model, the year and the state; the average of the model knows the first only."""
    draw = random.Random(7)
    rows = []
    for owner in range(2000):
        model, year, state = draw.randrange(8), draw.randrange(2005, 2025), draw.choice(["CA", "ny"])
        rate = 40 * 1.1**model * 1.05 ** (year - 2015) * (1.4 if state == "ny" else 1) * draw.uniform(0.95, 1.05)
        rows.append(listing(owner, f"{rate:.2f}", f"m{model}", year=str(year), state=state))
    estimates = rental_rate_estimate(spark.createDataFrame(rows, COLUMNS), us_states(spark))
    errors = estimate_errors(estimates).first()
    assert errors["listings"] == 2000
    assert errors["fair_error"] < 0.05 and errors["model_error"] > 0.2


def test_an_own_price_does_not_confirm_itself(spark):
    rows = [listing(owner, "50") for owner in range(200)]
    estimates = rental_rate_estimate(spark.createDataFrame([*rows, listing(999, "5000"), listing(999, "5000")], COLUMNS), us_states(spark))
    dear = estimates.filter("owner_id = 999").collect()
    assert len(dear) == 2 and all(abs(r["fair_rate"] - 50) < 0.01 and r["above_fair"] > 90 for r in dear)


def test_odd_listings(spark):
    """Every row comes back, priced or not; states listed twice do not double rows."""
    nothing = (None,) * 15
    odd = [nothing, nothing, listing("x", "N/D", year="", trips="-4"), listing(1, "0"), listing(2, "-5"), listing(3, "NaN", state="NY")]
    raw = spark.createDataFrame([*odd, *[listing(owner, "80", state="NY") for owner in range(50)]], COLUMNS)
    estimates = rental_rate_estimate(raw, us_states(spark)).collect()
    assert len(estimates) == 56 and all(r["fair_rate"] is not None for r in estimates)
    assert sum(r["rate_daily"] is None for r in estimates) == 6
    unpriced = rental_rate_estimate(raw.limit(4), us_states(spark)).collect()
    assert len(unpriced) == 4 and all(r["fair_rate"] is r["above_fair"] is r["model_rate"] is None for r in unpriced)
    assert rental_rate_estimate(raw.limit(0), us_states(spark)).count() == 0


def test_group_means_read_the_listings_once_each(spark):
    rows = [(i % 5, f"m{i % 3}", float(i)) for i in range(20)]
    listings = spark.createDataFrame(rows, "fold int, model string, log_rate double").selectExpr(
        "*", "'a' make", "'car' type", "'gas' fuel_type", "'town' city", "'ca' state_name"
    )
    plan = add_group_means(listings)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Join LeftOuter") == len(GROUPS)
    assert plan.count("strategy=broadcast") == len(GROUPS)
