"""Studies of persons over time: incidence of conditions, and what happens to the new
users of a drug.

Persons at risk are counted by subtraction: all persons of a group, less those who had
the condition before. So only diagnoses that were made meet the persons, never every
condition every person.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eraflow.operators.observation import days_within, is_observed
from eraflow.session import stored

DEFAULT_WASHOUT_DAYS = 365
GROUP = ("year", "gender_concept_id", "age_from")


def onsets(condition_eras: DataFrame) -> DataFrame:
    """The first day of each person's first era of a condition: person_id,
    condition_concept_id, onset."""
    return condition_eras.groupBy("person_id", "condition_concept_id").agg(
        F.min("condition_era_start_date").alias("onset")
    )


def age_from(year: Column, year_of_birth: Column) -> Column:
    """The decade of age reached in ``year``, by its first year; null if unknown."""
    return (F.floor((year - year_of_birth) / 10) * 10).cast("int")


def condition_incidence(condition_eras: DataFrame, spans: DataFrame, person: DataFrame) -> DataFrame:
    """New cases of each condition per calendar year, gender and age, the observed days
    of the persons at risk, and new cases per 1000 person-years of 365.25 days.

    A person is at risk up to the day of their first diagnosis, also if that day wasn't
    observed, which makes it no new case. Persons absent from ``person`` have null for
    gender and age. Groups without a new case have no row.
    """
    years = spans.select(
        "person_id", "first_day", "last_day", F.explode(F.sequence(F.year("first_day"), F.year("last_day"))).alias("year")
    )
    observed = F.struct(
        F.greatest("first_day", F.make_date("year", F.lit(1), F.lit(1))).alias("first_day"),
        F.least("last_day", F.make_date("year", F.lit(12), F.lit(31))).alias("last_day"),
    )
    by_year = years.groupBy("person_id", "year").agg(F.collect_list(observed).alias("observed"))
    people = person.select("person_id", "gender_concept_id", "year_of_birth")
    by_year = by_year.join(people, "person_id", "left").select(
        "person_id",
        "year",
        "gender_concept_id",
        age_from(F.col("year"), F.col("year_of_birth")).alias("age_from"),
        "observed",
        F.make_date("year", F.lit(12), F.lit(31)).alias("year_end"),
    )
    whole_year = days_within(F.col("observed"), F.make_date("year", F.lit(1), F.lit(1)), F.col("year_end"))
    everyone = by_year.groupBy(*GROUP).agg(F.sum(whole_year).alias("days"))

    # years from the onset on: a possible new case, and days no longer at risk
    since = onsets(condition_eras).join(by_year, "person_id").where(F.year("onset") <= F.col("year"))
    after = days_within(F.col("observed"), F.date_add("onset", 1), F.col("year_end"))
    cases = since.groupBy("condition_concept_id", *GROUP).agg(
        F.count(F.when(is_observed(F.col("observed"), F.col("onset")), 1)).alias("new_cases"), F.sum(after).alias("after")
    )
    same = [cases[c].eqNullSafe(everyone[c]) for c in GROUP]
    at_risk = F.col("days") - F.col("after")
    return cases.where(F.col("new_cases") > 0).join(everyone, same).select(
        "condition_concept_id",
        *[cases[c] for c in GROUP],
        "new_cases",
        at_risk.alias("days_at_risk"),
        (F.col("new_cases") * 1000 * 365.25 / at_risk).alias("rate"),
    )


def new_users(drug_eras: DataFrame, spans: DataFrame, washout_days: int = DEFAULT_WASHOUT_DAYS) -> DataFrame:
    """Persons whose first use of an ingredient is known to be their first: they were
    observed on its day and on all ``washout_days`` days before.

    Columns: person_id, drug_concept_id, start_date, era_end_date (of the era starting
    that day, the latest if several), observed_until (the last day of unbroken
    observation) and followed_until, the earlier of these two.
    """
    latest = F.struct(F.col("drug_era_start_date").alias("start"), (-F.unix_date("drug_era_end_date")).alias("end"))
    first = drug_eras.groupBy("person_id", "drug_concept_id").agg(F.min(latest).alias("first"))
    users = first.select(
        "person_id",
        "drug_concept_id",
        F.col("first.start").alias("start_date"),
        F.date_from_unix_date(-F.col("first.end")).alias("era_end_date"),
    )
    start = F.col("start_date")
    seen = (F.col("first_day") <= F.date_sub(start, washout_days)) & (start <= F.col("last_day"))
    return users.join(spans, "person_id").where(seen).select(
        *users.columns,
        F.col("last_day").alias("observed_until"),
        F.least("era_end_date", "last_day").alias("followed_until"),
    )


def new_user_outcomes(users: DataFrame, condition_eras: DataFrame) -> DataFrame:
    """How often new users of an ingredient get a first diagnosis while on it.

    Per ingredient and condition with a case: persons_at_risk (new users without an
    earlier diagnosis of it), cases (first diagnosed after the day of the start, up to
    followed_until) and days_at_risk (followed days of persons at risk, of a case up to
    the diagnosis).
    """
    everyone, diagnosed = _followed_and_diagnosed(users, condition_eras, ["drug_concept_id"])
    return diagnosed.where(F.col("cases") > 0).join(everyone, "drug_concept_id").select(
        "drug_concept_id",
        "condition_concept_id",
        (F.col("users") - F.col("before")).alias("persons_at_risk"),
        "cases",
        (F.col("days") - F.col("lost")).alias("days_at_risk"),
    )


def _followed_and_diagnosed(users: DataFrame, condition_eras: DataFrame, by: list[str]) -> tuple[DataFrame, DataFrame]:
    """New users and their followed days per group, and per group and condition how many
    were diagnosed before the start or while followed (cases), and how many followed days
    they are no longer at risk."""
    followed = F.datediff("followed_until", "start_date").cast("long")
    everyone = users.groupBy(*by).agg(F.count(F.lit(1)).alias("users"), F.sum(followed).alias("days"))
    met = users.join(onsets(condition_eras), "person_id").where(F.col("onset") <= F.col("followed_until"))
    before = F.col("onset") <= F.col("start_date")
    lost = F.when(before, followed).otherwise(F.datediff("followed_until", "onset"))
    diagnosed = met.groupBy(*by, "condition_concept_id").agg(
        F.count(F.when(before, 1)).alias("before"), F.count(F.when(~before, 1)).alias("cases"), F.sum(lost).alias("lost")
    )
    return everyone, diagnosed


def class_safety_comparison(
    users: DataFrame, condition_eras: DataFrame, classes: DataFrame, person: DataFrame
) -> DataFrame:
    """Whether new users of an ingredient get a condition more often than new users of
    the other ingredients of its drug class (its peers).

    Per class, ingredient and condition with a case in the class: cases and days at risk
    of both sides, and ``rate_ratio``, their rates compared among persons of equal gender
    and age (Mantel-Haenszel); null if no peer's case can be compared.

    Peers are counted as the whole class less the ingredient, so ingredients never meet
    each other.
    """
    people = users.join(person.select("person_id", "gender_concept_id", "year_of_birth"), "person_id", "left")
    age = age_from(F.year("start_date"), F.col("year_of_birth"))
    alike = F.to_json(F.struct("gender_concept_id", age.alias("age_from"))).alias("alike")
    people = people.select(*users.columns, alike)
    everyone, diagnosed = _followed_and_diagnosed(people, condition_eras, ["drug_concept_id", "alike"])
    # small tables that each side reads several times
    everyone, diagnosed = (stored(df.join(classes, "drug_concept_id")) for df in (everyone, diagnosed))

    place = ["drug_class_concept_id", "condition_concept_id"]
    members = everyone.select("drug_class_concept_id", "drug_concept_id").distinct()

    def sides(group: list[str]) -> DataFrame:
        """Cases (c) and days at risk (d) of each ingredient, and those of its peers (p
        and q), per condition and ``group`` with a case in the class."""
        own_days = everyone.groupBy("drug_class_concept_id", "drug_concept_id", *group).agg(F.sum("days").alias("days"))
        own = diagnosed.groupBy(*place, "drug_concept_id", *group).agg(F.sum("cases").alias("c"), F.sum("lost").alias("lost"))
        class_days = own_days.groupBy("drug_class_concept_id", *group).agg(F.sum("days").alias("class_days"))
        in_class = own.groupBy(*place, *group).agg(F.sum("c").alias("class_c"), F.sum("lost").alias("class_lost"))
        met = in_class.where("class_c > 0").join(class_days, ["drug_class_concept_id", *group])
        met = met.join(members, "drug_class_concept_id")
        met = met.join(own_days, ["drug_class_concept_id", "drug_concept_id", *group], "left")
        met = met.join(own, [*place, "drug_concept_id", *group], "left").na.fill(0)
        d = F.col("days") - F.col("lost")
        peers = (F.col("class_c") - F.col("c")).alias("p"), (F.col("class_days") - F.col("class_lost") - d).alias("q")
        return met.select(*place, "drug_concept_id", "c", d.alias("d"), *peers)

    # groups without a case add nothing to the ratio, only to the days
    both = F.when(F.col("d") + F.col("q") > 0, F.col("d") + F.col("q"))
    more, less = F.sum(F.col("c") * F.col("q") / both), F.sum(F.col("p") * F.col("d") / both)
    ratio = sides(["alike"]).groupBy(*place, "drug_concept_id").agg(F.when(less > 0, more / less).alias("rate_ratio"))
    return sides([]).join(ratio, [*place, "drug_concept_id"]).select(
        "drug_class_concept_id",
        "drug_concept_id",
        "condition_concept_id",
        F.col("c").alias("cases"),
        F.col("d").alias("days_at_risk"),
        F.col("p").alias("peer_cases"),
        F.col("q").alias("peer_days_at_risk"),
        "rate_ratio",
    )


def treatment_persistence(users: DataFrame, persistence_days: int = 30) -> DataFrame:
    """How many new users stay on each ingredient for how long (Kaplan-Meier).

    A person stops at the end of their first era if they were observed as long as a
    refill would have continued it; otherwise they are lost from observation after their
    followed days. Per ingredient and number of days after which someone stops: at_risk
    (still on the drug or stopping then), stopped, and share_on_drug afterwards.
    """
    stops = F.col("observed_until") >= F.date_add("era_end_date", persistence_days - 1)
    days = F.datediff("followed_until", "start_date").cast("long").alias("days_on_drug")
    ends = users.groupBy("drug_concept_id", days).agg(
        F.count(F.lit(1)).alias("leaving"), F.count(F.when(stops, 1)).alias("stopped")
    )
    by_days = Window.partitionBy("drug_concept_id").orderBy("days_on_drug")
    later = by_days.rowsBetween(0, Window.unboundedFollowing)
    so_far = by_days.rowsBetween(Window.unboundedPreceding, 0)
    at_risk = ends.withColumn("at_risk", F.sum("leaving").over(later))
    shares = at_risk.withColumn("share_on_drug", F.product(1 - F.col("stopped") / F.col("at_risk")).over(so_far))
    return shares.where(F.col("stopped") > 0).select("drug_concept_id", "days_on_drug", "at_risk", "stopped", "share_on_drug")


def new_user_characteristics(
    users: DataFrame,
    condition_eras: DataFrame,
    drug_eras: DataFrame,
    person: DataFrame,
    washout_days: int = DEFAULT_WASHOUT_DAYS,
) -> DataFrame:
    """What the new users of each ingredient have in common, against all other new users.

    Characteristics are each 'condition' and 'drug' with an era on any of the
    ``washout_days`` before the start, the 'gender', and the 'age' by decade; unknown
    gender and age are a value of their own. Per ingredient, characteristic and value:
    new_users, persons with it, their share, the share among the new users of all other
    ingredients, and the standardised difference of the two shares.
    """
    started = users.select("person_id", "drug_concept_id", "start_date")
    eras = [
        table.select("person_id", F.lit(kind).alias("characteristic"), F.col(concept).alias("value"), F.col(start).alias("first"), F.col(end).alias("last"))
        for kind, table, concept, start, end in (
            ("condition", condition_eras, "condition_concept_id", "condition_era_start_date", "condition_era_end_date"),
            ("drug", drug_eras, "drug_concept_id", "drug_era_start_date", "drug_era_end_date"),
        )
    ]
    before = (F.col("first") < F.col("start_date")) & (F.col("last") >= F.date_sub("start_date", washout_days))
    had = started.join(eras[0].unionByName(eras[1]), "person_id").where(before)
    had = had.select("person_id", "drug_concept_id", "characteristic", "value").distinct()
    age = age_from(F.year("start_date"), F.col("year_of_birth")).cast("long")
    known = F.array(
        F.struct(F.lit("gender").alias("characteristic"), F.col("gender_concept_id").alias("value")),
        F.struct(F.lit("age").alias("characteristic"), age.alias("value")),
    )
    people = started.join(person.select("person_id", "gender_concept_id", "year_of_birth"), "person_id", "left")
    people = people.select("person_id", "drug_concept_id", F.inline(known))
    counts = had.unionByName(people).groupBy("drug_concept_id", "characteristic", "value").agg(F.count(F.lit(1)).alias("persons"))

    everyone = started.groupBy("drug_concept_id").agg(F.count(F.lit(1)).alias("new_users"))
    everyone = everyone.withColumn("all_users", F.sum("new_users").over(Window.partitionBy(F.lit(1))))
    same_value = Window.partitionBy("characteristic", "value")
    compared = counts.withColumn("all_persons", F.sum("persons").over(same_value)).join(everyone, "drug_concept_id")
    others = F.col("all_users") - F.col("new_users")
    compared = compared.withColumns(
        {
            "share": F.col("persons") / F.col("new_users"),
            "other_share": F.when(others > 0, (F.col("all_persons") - F.col("persons")) / others),
        }
    )
    spread = F.sqrt((F.col("share") * (1 - F.col("share")) + F.col("other_share") * (1 - F.col("other_share"))) / 2)
    return compared.select(
        "drug_concept_id",
        "characteristic",
        "value",
        "new_users",
        "persons",
        "share",
        "other_share",
        F.when(spread > 0, (F.col("share") - F.col("other_share")) / spread).alias("difference"),
    )


def prescribing_cascades(users: DataFrame, window_days: int = 365) -> DataFrame:
    """Pairs of ingredients that persons start in one order more often than chance, as
    when the second treats a side effect of the first.

    Per two ingredients (``drug_a`` has the smaller id) that a person started 1 to
    ``window_days`` days apart: a_first and b_first, persons by the order of their starts;
    chance_a_first and chance_b_first, the same orders over the starts of any two persons,
    which show how the use of both changed over time; and ``sequence_ratio``, the odds of
    the first two over those of the last two, null where b_first or chance_a_first is 0.

    Starts of different persons meet as counts per ingredient and day, so that work grows
    with the ingredients and the calendar, not with pairs of persons.
    """
    starts = users.select("person_id", F.col("drug_concept_id").alias("drug"), F.unix_date("start_date").alias("day"))
    starts = stored(starts)

    later = starts.toDF("person_id", "drug_b", "day_b")
    apart = F.col("day_b") - F.col("day")
    pairs = starts.withColumnRenamed("drug", "drug_a").join(later, "person_id")
    pairs = pairs.where((F.col("drug_a") < F.col("drug_b")) & F.abs(apart).between(1, window_days))
    persons = pairs.groupBy("drug_a", "drug_b").agg(
        F.count(F.when(apart > 0, 1)).alias("a_first"), F.count(F.when(apart < 0, 1)).alias("b_first")
    )

    # a row for every day from which a start of the ingredient is near
    daily = stored(starts.groupBy("drug", "day").agg(F.count(F.lit(1)).alias("n")))
    reach = F.sequence(F.min("day") - window_days, F.max("day"))
    calendar = daily.groupBy("drug").agg(reach.alias("days")).select("drug", F.explode("days").alias("day"), F.lit(0).alias("n"))
    by_day = Window.partitionBy("drug").orderBy("day")
    until = F.sum("n").over(by_day.rangeBetween(Window.unboundedPreceding, window_days))
    following = until - F.sum("n").over(by_day.rangeBetween(Window.unboundedPreceding, 0))
    ahead = daily.unionByName(calendar).groupBy("drug", "day").agg(F.sum("n").alias("n"))
    ahead = ahead.select(F.col("drug").alias("second"), "day", following.alias("following")).where("following > 0")
    met = daily.join(ahead, "day").where(F.col("drug") != F.col("second"))
    both = F.col("n") * F.col("following")
    a_leads = F.col("drug") < F.col("second")
    chance = met.groupBy(F.least("drug", "second").alias("drug_a"), F.greatest("drug", "second").alias("drug_b")).agg(
        F.sum(F.when(a_leads, both).otherwise(0)).alias("chance_a_first"),
        F.sum(F.when(a_leads, 0).otherwise(both)).alias("chance_b_first"),
    )
    expected = F.col("b_first").cast("double") * F.col("chance_a_first")
    ratio = F.when(expected > 0, F.col("a_first").cast("double") * F.col("chance_b_first") / expected)
    return persons.join(chance, ["drug_a", "drug_b"]).withColumn("sequence_ratio", ratio)
