"""What the studies return, stated as SQL for DuckDB over the same tables.

Time is counted day by day here: one row for each observed or treated day. That is
plain to read and independent of how the Spark jobs work with spans.
"""

from __future__ import annotations

from eraflow.plans.duckdb_sql import (
    CONDITION_ERA_SQL,
    DRUG_ERA_NON_STOCKPILE_SQL,
    DRUG_ERA_PER_INGREDIENT_SQL,
    FIRST_DRUG_ERA_SQL,
    INGREDIENT_EXPOSURES_SQL,
    TYPED_CONDITIONS_SQL,
    valid_date,
)

# observed_days: one row per person and observed day; observed_spans: their unbroken runs
OBSERVED_CTE = f"""
observed_days AS (
  SELECT DISTINCT person_id, unnest(generate_series(s, e, INTERVAL 1 DAY))::DATE AS day
  FROM (SELECT person_id, {valid_date('observation_period_start_date')} AS s,
               {valid_date('observation_period_end_date')} AS e FROM observation_period)
  WHERE s <= e
),
observed_spans AS (
  SELECT person_id, min(day) AS first_day, max(day) AS last_day
  FROM (SELECT *, day - CAST(row_number() OVER (PARTITION BY person_id ORDER BY day) AS INTEGER) AS run FROM observed_days)
  GROUP BY person_id, run
)"""

CONDITION_ERAS_CTE = f"condition_eras AS ({CONDITION_ERA_SQL})"
DRUG_ERAS_CTE = f"drug_eras AS ({DRUG_ERA_NON_STOCKPILE_SQL})"

OBSERVED_ERAS_SQL = f"""WITH {OBSERVED_CTE}, {CONDITION_ERAS_CTE}, {DRUG_ERAS_CTE},
eras AS (
  SELECT 'condition_era' AS era_table, person_id, condition_concept_id AS concept_id,
         condition_era_start_date AS era_start_date, condition_era_end_date AS era_end_date FROM condition_eras
  UNION ALL
  SELECT 'drug_era_non_stockpile', person_id, drug_concept_id, drug_era_start_date, drug_era_end_date FROM drug_eras
)
SELECT era_table, person_id, concept_id, era_start_date, era_end_date,
       min(day) AS observed_start_date, max(day) AS observed_end_date
FROM eras JOIN observed_days USING (person_id) JOIN observed_spans USING (person_id)
WHERE day BETWEEN era_start_date AND era_end_date AND day BETWEEN first_day AND last_day
GROUP BY era_table, person_id, concept_id, era_start_date, era_end_date, first_day"""

TREATMENT_GAPS_SQL = f"""WITH {OBSERVED_CTE}, {DRUG_ERAS_CTE},
treated AS (
  SELECT DISTINCT person_id, drug_concept_id,
         unnest(generate_series(drug_era_start_date, drug_era_end_date, INTERVAL 1 DAY))::DATE AS day
  FROM drug_eras
),
gaps AS (
  SELECT person_id, drug_concept_id, day + 1 AS gap_start_date, following - 1 AS gap_end_date
  FROM (SELECT *, lead(day) OVER (PARTITION BY person_id, drug_concept_id ORDER BY day) AS following FROM treated)
  WHERE following > day + 1
)
SELECT g.*, CAST(gap_end_date - gap_start_date + 1 AS BIGINT) AS gap_days,
       CAST((SELECT count(*) FROM observed_days o
             WHERE o.person_id = g.person_id AND o.day BETWEEN gap_start_date AND gap_end_date) AS BIGINT) AS observed_days
FROM gaps g"""


def _checks_sql(table: str, id_col: str, concept_col: str, start_col: str, domain: str) -> str:
    checks = {
        "unknown_person": "r.person_id NOT IN (SELECT person_id FROM person)",
        "no_concept": f"r.{concept_col} = 0",
        "unknown_concept": f"r.{concept_col} <> 0 AND r.{concept_col} NOT IN (SELECT concept_id FROM concept)",
        "wrong_domain": f"r.{concept_col} IN (SELECT concept_id FROM concept WHERE concept_id <> 0 AND domain_id <> '{domain}')",
        "conflicting_id": f"r.{id_col} IN (SELECT {id_col} FROM (SELECT DISTINCT * FROM {table}) GROUP BY 1 HAVING count(*) > 1)",
        "before_birth": f"year({valid_date(start_col)}) < (SELECT year_of_birth FROM person p WHERE p.person_id = r.person_id)",
        "not_observed": f"{valid_date(start_col)} IS NOT NULL AND (r.person_id, {valid_date(start_col)}) NOT IN (SELECT (person_id, day) FROM observed_days)",
    }
    return "\nUNION ALL\n".join(
        f"SELECT '{table}' AS table_name, '{name}' AS check_name, CAST(count(*) AS BIGINT) AS checked_rows, "
        f"CAST(count(*) FILTER (WHERE {fails}) AS BIGINT) AS failed_rows FROM {table} r"
        for name, fails in checks.items()
    )


CLINICAL_DATA_CHECKS_SQL = f"""WITH {OBSERVED_CTE}
{_checks_sql('condition_occurrence', 'condition_occurrence_id', 'condition_concept_id', 'condition_start_date', 'Condition')}
UNION ALL
{_checks_sql('drug_exposure', 'drug_exposure_id', 'drug_concept_id', 'drug_exposure_start_date', 'Drug')}"""

ONSETS_CTE = """onsets AS (
  SELECT person_id, condition_concept_id, min(condition_era_start_date) AS onset FROM condition_eras GROUP BY 1, 2
)"""

CONDITION_INCIDENCE_SQL = f"""WITH {OBSERVED_CTE}, {CONDITION_ERAS_CTE}, {ONSETS_CTE},
person_days AS (
  SELECT o.person_id, day, CAST(year(day) AS INTEGER) AS year, gender_concept_id,
         CAST(10 * floor((year(day) - year_of_birth) / 10.0) AS INTEGER) AS age_from
  FROM observed_days o LEFT JOIN person USING (person_id)
),
cases AS (
  SELECT condition_concept_id, year, gender_concept_id, age_from, count(*) AS new_cases
  FROM onsets JOIN person_days ON onsets.person_id = person_days.person_id AND onset = day GROUP BY 1, 2, 3, 4
),
day_counts AS (
  SELECT year, gender_concept_id, age_from, count(*) AS days FROM person_days GROUP BY 1, 2, 3
),
days_after AS (
  SELECT condition_concept_id, year, gender_concept_id, age_from, count(*) AS days
  FROM onsets JOIN person_days ON onsets.person_id = person_days.person_id AND day > onset GROUP BY 1, 2, 3, 4
)
SELECT c.condition_concept_id, c.year, c.gender_concept_id, c.age_from, CAST(c.new_cases AS BIGINT) AS new_cases,
       CAST(d.days - coalesce(a.days, 0) AS BIGINT) AS days_at_risk,
       c.new_cases * 1000 * 365.25::DOUBLE / (d.days - coalesce(a.days, 0)) AS rate
FROM cases c
JOIN day_counts d ON c.year = d.year AND c.gender_concept_id IS NOT DISTINCT FROM d.gender_concept_id
  AND c.age_from IS NOT DISTINCT FROM d.age_from
LEFT JOIN days_after a ON c.condition_concept_id = a.condition_concept_id AND c.year = a.year
  AND c.gender_concept_id IS NOT DISTINCT FROM a.gender_concept_id AND c.age_from IS NOT DISTINCT FROM a.age_from"""


def new_users_cte(washout_days: int = 365) -> str:
    """new_users: the first start of each ingredient after an observed washout."""
    return f"""{OBSERVED_CTE}, {CONDITION_ERAS_CTE}, {ONSETS_CTE}, ingredient_eras AS ({DRUG_ERA_PER_INGREDIENT_SQL}),
new_users AS (
  SELECT f.person_id, f.drug_concept_id, start_date, era_end_date, last_day AS observed_until,
         least(era_end_date, last_day) AS followed_until
  FROM (
    SELECT person_id, drug_concept_id, drug_era_start_date AS start_date, max(drug_era_end_date) AS era_end_date
    FROM ingredient_eras e
    WHERE drug_era_start_date = (SELECT min(drug_era_start_date) FROM ingredient_eras x
                                 WHERE x.person_id = e.person_id AND x.drug_concept_id = e.drug_concept_id)
    GROUP BY 1, 2, 3
  ) f JOIN observed_spans o ON f.person_id = o.person_id AND start_date BETWEEN first_day + {washout_days} AND last_day
)"""


NEW_USER_OUTCOMES_SQL = f"""WITH {new_users_cte()},
conditions AS (SELECT DISTINCT condition_concept_id FROM onsets),
pairs AS (
  SELECT u.*, c.condition_concept_id, onset FROM new_users u CROSS JOIN conditions c
  LEFT JOIN onsets o ON o.person_id = u.person_id AND o.condition_concept_id = c.condition_concept_id
)
SELECT drug_concept_id, condition_concept_id, CAST(count(*) AS BIGINT) AS persons_at_risk,
       CAST(count(*) FILTER (WHERE onset <= followed_until) AS BIGINT) AS cases,
       CAST(sum(least(followed_until, coalesce(onset, followed_until)) - start_date) AS BIGINT) AS days_at_risk
FROM pairs WHERE onset IS NULL OR onset > start_date
GROUP BY 1, 2 HAVING count(*) FILTER (WHERE onset <= followed_until) > 0"""

TREATMENT_PERSISTENCE_SQL = f"""WITH {new_users_cte()},
stays AS (
  SELECT drug_concept_id, followed_until - start_date AS days, observed_until >= era_end_date + 29 AS stops FROM new_users
),
steps AS (
  SELECT s.drug_concept_id, s.days, count(*) FILTER (WHERE s.stops) AS stopped,
         (SELECT count(*) FROM stays x WHERE x.drug_concept_id = s.drug_concept_id AND x.days >= s.days) AS at_risk
  FROM stays s GROUP BY 1, 2 HAVING count(*) FILTER (WHERE s.stops) > 0
)
SELECT drug_concept_id, CAST(days AS BIGINT) AS days_on_drug, CAST(at_risk AS BIGINT) AS at_risk,
       CAST(stopped AS BIGINT) AS stopped,
       (SELECT product(1 - x.stopped / x.at_risk) FROM steps x
        WHERE x.drug_concept_id = s.drug_concept_id AND x.days <= s.days) AS share_on_drug
FROM steps s"""

NEW_USER_CHARACTERISTICS_SQL = f"""WITH {new_users_cte()},
had AS (
  SELECT DISTINCT u.person_id, u.drug_concept_id, 'condition' AS characteristic, condition_concept_id AS value
  FROM new_users u JOIN condition_eras e ON u.person_id = e.person_id
  WHERE condition_era_start_date <= start_date - 1 AND condition_era_end_date >= start_date - 365
  UNION ALL
  SELECT DISTINCT u.person_id, u.drug_concept_id, 'drug', e.drug_concept_id
  FROM new_users u JOIN ingredient_eras e ON u.person_id = e.person_id
  WHERE drug_era_start_date <= start_date - 1 AND drug_era_end_date >= start_date - 365
  UNION ALL
  SELECT u.person_id, drug_concept_id, 'gender', gender_concept_id FROM new_users u LEFT JOIN person USING (person_id)
  UNION ALL
  SELECT u.person_id, drug_concept_id, 'age', CAST(10 * floor((year(start_date) - year_of_birth) / 10.0) AS BIGINT)
  FROM new_users u LEFT JOIN person USING (person_id)
),
shares AS (
  SELECT h.drug_concept_id, characteristic, value, count(*) AS persons,
         (SELECT count(*) FROM new_users u WHERE u.drug_concept_id = h.drug_concept_id) AS new_users,
         (SELECT count(*) FROM new_users u WHERE u.drug_concept_id <> h.drug_concept_id) AS others,
         (SELECT count(*) FROM had x WHERE x.drug_concept_id <> h.drug_concept_id AND x.characteristic = h.characteristic
            AND x.value IS NOT DISTINCT FROM h.value) AS others_with
  FROM had h GROUP BY ALL
)
SELECT drug_concept_id, characteristic, value, CAST(new_users AS BIGINT) AS new_users, CAST(persons AS BIGINT) AS persons,
       persons / new_users AS share, others_with / nullif(others, 0) AS other_share,
       (share - other_share) / nullif(sqrt((share * (1 - share) + other_share * (1 - other_share)) / 2), 0) AS difference
FROM shares"""

DRUG_CLASSES_CTE = """classes AS (
  SELECT DISTINCT ancestor_concept_id AS drug_class_concept_id, descendant_concept_id AS drug_concept_id
  FROM concept_ancestor WHERE ancestor_concept_id IN (SELECT concept_id FROM concept WHERE vocabulary_id = 'ATC')
)"""

TREATMENT_PATHWAYS_SQL = f"""WITH {DRUG_ERAS_CTE}, {DRUG_CLASSES_CTE},
steps AS (SELECT person_id, drug_concept_id, min(drug_era_start_date) AS start FROM drug_eras GROUP BY 1, 2),
paths AS (
  SELECT drug_class_concept_id, person_id, list(drug_concept_id ORDER BY start, drug_concept_id) AS pathway
  FROM steps JOIN classes USING (drug_concept_id) GROUP BY 1, 2
)
SELECT drug_class_concept_id, pathway, CAST(count(*) AS BIGINT) AS persons FROM paths GROUP BY 1, 2"""

LIKELY_DRUG_REASONS_SQL = f"""WITH first_eras AS ({FIRST_DRUG_ERA_SQL}),
diagnoses AS (SELECT * FROM ({TYPED_CONDITIONS_SQL}) WHERE condition_concept_id <> 0),
latest AS (
  SELECT person_id, drug_concept_id, first_start_date,
         (SELECT max(start_date) FROM diagnoses d WHERE d.person_id = f.person_id AND start_date <= first_start_date) AS diagnosis_date
  FROM first_eras f
)
SELECT l.*, (SELECT list(DISTINCT condition_concept_id ORDER BY condition_concept_id) FROM diagnoses d
             WHERE d.person_id = l.person_id AND start_date = diagnosis_date) AS condition_concept_ids,
       CAST(first_start_date - diagnosis_date AS INTEGER) AS days_before
FROM latest l"""

LAPSE_ALERTS_SQL = f"""WITH exposures AS ({INGREDIENT_EXPOSURES_SQL}),
today AS (SELECT max(start_date) AS today FROM exposures),
supplies AS (
  SELECT person_id, ingredient_concept_id AS drug_concept_id, max(end_date) AS supplied_until FROM exposures GROUP BY 1, 2
)
SELECT person_id, drug_concept_id, supplied_until, supplied_until + 30 AS alert_date,
       CAST(today - (supplied_until + 30) AS INTEGER) AS days_overdue
FROM supplies, today WHERE supplied_until + 30 <= today"""

# every new user of a class meets every condition that has a case in it
CLASS_SAFETY_COMPARISON_SQL = f"""WITH {new_users_cte()}, {DRUG_CLASSES_CTE},
members AS (
  SELECT u.*, drug_class_concept_id, gender_concept_id, floor((year(start_date) - year_of_birth) / 10.0) AS decade
  FROM new_users u JOIN classes USING (drug_concept_id) LEFT JOIN person USING (person_id)
),
with_case AS (
  SELECT DISTINCT drug_class_concept_id, condition_concept_id FROM members m JOIN onsets o ON o.person_id = m.person_id
  WHERE onset > start_date AND onset <= followed_until
),
risks AS (
  SELECT m.drug_class_concept_id, m.drug_concept_id, w.condition_concept_id, gender_concept_id, decade,
         count(*) FILTER (WHERE onset > start_date AND onset <= followed_until) AS c,
         coalesce(sum(least(followed_until, coalesce(onset, followed_until)) - start_date)
                  FILTER (WHERE onset IS NULL OR onset > start_date), 0) AS d
  FROM members m JOIN with_case w ON w.drug_class_concept_id = m.drug_class_concept_id
  LEFT JOIN onsets o ON o.person_id = m.person_id AND o.condition_concept_id = w.condition_concept_id
  GROUP BY ALL
),
drugs AS (SELECT DISTINCT drug_class_concept_id, drug_concept_id FROM members),
sides AS (
  SELECT r.drug_class_concept_id, x.drug_concept_id, condition_concept_id, gender_concept_id, decade,
         sum(CASE WHEN r.drug_concept_id = x.drug_concept_id THEN c ELSE 0 END) AS c,
         sum(CASE WHEN r.drug_concept_id = x.drug_concept_id THEN d ELSE 0 END) AS d,
         sum(CASE WHEN r.drug_concept_id <> x.drug_concept_id THEN c ELSE 0 END) AS p,
         sum(CASE WHEN r.drug_concept_id <> x.drug_concept_id THEN d ELSE 0 END) AS q
  FROM risks r JOIN drugs x ON r.drug_class_concept_id = x.drug_class_concept_id GROUP BY ALL
)
SELECT drug_class_concept_id, drug_concept_id, condition_concept_id, CAST(sum(c) AS BIGINT) AS cases,
       CAST(sum(d) AS BIGINT) AS days_at_risk, CAST(sum(p) AS BIGINT) AS peer_cases, CAST(sum(q) AS BIGINT) AS peer_days_at_risk,
       sum(c * q / (d + q)) FILTER (WHERE d + q > 0) / nullif(sum(p * d / (d + q)) FILTER (WHERE d + q > 0), 0) AS rate_ratio
FROM sides GROUP BY ALL"""

# every start meets every other one
PRESCRIBING_CASCADES_SQL = f"""WITH {new_users_cte()},
near AS (
  SELECT a.drug_concept_id AS drug_a, b.drug_concept_id AS drug_b, a.start_date < b.start_date AS a_leads,
         a.person_id = b.person_id AS same_person
  FROM new_users a JOIN new_users b ON a.drug_concept_id < b.drug_concept_id
  WHERE abs(a.start_date - b.start_date) BETWEEN 1 AND 365
),
counts AS (
  SELECT drug_a, drug_b, count(*) FILTER (WHERE same_person AND a_leads) AS a_first,
         count(*) FILTER (WHERE same_person AND NOT a_leads) AS b_first,
         count(*) FILTER (WHERE a_leads) AS chance_a_first, count(*) FILTER (WHERE NOT a_leads) AS chance_b_first
  FROM near GROUP BY 1, 2
)
SELECT *, a_first * chance_b_first / nullif(CAST(b_first * chance_a_first AS DOUBLE), 0) AS sequence_ratio
FROM counts WHERE a_first + b_first > 0"""
