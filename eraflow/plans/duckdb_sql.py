"""What the jobs return, stated as SQL for DuckDB over the same tables.

Each constant is one statement over views named as the stored tables
(condition_occurrence, drug_exposure, concept, concept_ancestor, ...). The
statements use the textbook window formulation of the era merge (one ordered
walk per key), independent of the plan the Spark jobs use, so tests
can compare the two row for row.
"""

from __future__ import annotations

import re


def valid_date(col: str) -> str:
    return f"(CASE WHEN regexp_full_match({col}, '[0-9]{{8}}') THEN try_strptime({col}, '%Y%m%d')::DATE END)"


TYPED_CONDITIONS_CTE = f"""
typed_conditions_raw AS (
  SELECT condition_occurrence_id, person_id, condition_concept_id,
         condition_end_date AS end_text,
         {valid_date('condition_start_date')} AS s0,
         {valid_date('condition_end_date')} AS e0
  FROM condition_occurrence
),
typed_conditions AS (
  SELECT condition_occurrence_id, person_id, condition_concept_id,
         s0 AS start_date, COALESCE(e0, s0 + 1) AS end_date, end_text IS NULL AS end_imputed
  FROM typed_conditions_raw
  WHERE s0 IS NOT NULL AND (end_text IS NULL OR e0 IS NOT NULL) AND COALESCE(e0, s0 + 1) >= s0
)"""

TYPED_EXPOSURES_CTE = f"""
typed_exposures_raw AS (
  SELECT drug_exposure_id, person_id, drug_concept_id, unit_concept_id, dose_value, days_supply,
         drug_exposure_end_date AS end_text,
         {valid_date('drug_exposure_start_date')} AS s0,
         {valid_date('drug_exposure_end_date')} AS e0
  FROM drug_exposure
),
typed_exposures_ended AS (
  SELECT *, COALESCE(e0, s0 + days_supply, s0 + 1) AS end_date,
         CASE WHEN end_text IS NOT NULL THEN 'given' WHEN days_supply IS NOT NULL THEN 'supply' ELSE 'default' END AS end_source
  FROM typed_exposures_raw
),
typed_exposures AS (
  SELECT drug_exposure_id, person_id, drug_concept_id, s0 AS start_date, end_date, end_source,
         unit_concept_id, CASE WHEN dose_value = '' THEN NULL ELSE dose_value END AS dose_value
  FROM typed_exposures_ended
  WHERE s0 IS NOT NULL AND (end_text IS NULL OR e0 IS NOT NULL) AND end_date >= s0
)"""

INGREDIENT_MAP_CTE = """
ingredients AS (
  SELECT concept_id FROM concept WHERE vocabulary_id = 'RxNorm' AND concept_class_id = 'Ingredient'
),
ingredient_pairs AS (
  SELECT a.* FROM concept_ancestor a WHERE a.ancestor_concept_id IN (SELECT concept_id FROM ingredients)
),
ingredient_map AS (
  SELECT descendant_concept_id AS drug_concept_id, max(ancestor_concept_id) AS ingredient_concept_id
  FROM ingredient_pairs GROUP BY descendant_concept_id
)"""

INGREDIENT_EXPOSURES_CTE = f"""{TYPED_EXPOSURES_CTE},{INGREDIENT_MAP_CTE},
ingredient_exposures AS (
  SELECT t.drug_exposure_id, t.person_id, m.ingredient_concept_id, t.unit_concept_id, t.dose_value,
         t.start_date, t.end_date
  FROM typed_exposures t JOIN ingredient_map m ON t.drug_concept_id = m.drug_concept_id
)"""


def merge_cte(name: str, source: str, keys: list[str], window: int = 30, zero_split: bool = True) -> str:
    """CTEs ending in ``name``: one row per chained era of ``source``
    (columns keys..., start_date, end_date) with counts and both gaps."""
    k = ", ".join(keys)
    opens = "(gb OR end_date = island_start)" if zero_split else "gb"
    return f"""
{name}_ordered AS (
  SELECT {k}, start_date, end_date,
         row_number() OVER (PARTITION BY {k} ORDER BY start_date, end_date) AS rn
  FROM {source}
),
{name}_prev AS (
  SELECT *, max(end_date) OVER (PARTITION BY {k} ORDER BY rn ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS pe
  FROM {name}_ordered
),
{name}_breaks AS (
  SELECT *, (pe IS NULL OR date_diff('day', pe, start_date) >= {window}) AS gb FROM {name}_prev
),
{name}_islands AS (
  SELECT *, max(CASE WHEN gb THEN start_date END) OVER (PARTITION BY {k} ORDER BY rn ROWS UNBOUNDED PRECEDING) AS island_start
  FROM {name}_breaks
),
{name}_opens AS (
  SELECT *, {opens} AS op FROM {name}_islands
),
{name}_numbered AS (
  SELECT *, sum(CASE WHEN op THEN 1 ELSE 0 END) OVER (PARTITION BY {k} ORDER BY rn ROWS UNBOUNDED PRECEDING) AS era_no
  FROM {name}_opens
),
{name} AS (
  SELECT {k}, min(start_date) AS era_start_date, max(end_date) AS era_end_date,
         CAST(count(*) AS BIGINT) AS record_count,
         CAST(sum(CASE WHEN op THEN 0 ELSE greatest(date_diff('day', pe, start_date), 0) END) AS BIGINT) AS gap_days_non_stockpile,
         CAST(sum(CASE WHEN op THEN 0
                       WHEN start_date > pe THEN date_diff('day', pe, start_date)
                       WHEN start_date = pe THEN -1
                       ELSE date_diff('day', least(end_date, pe), start_date) END) AS BIGINT) AS gap_days_stockpile
  FROM {name}_numbered
  WHERE {window} >= 0
  GROUP BY {k}, era_no
)"""


def _condition_era_sql(window: int = 30, zero_split: bool = True) -> str:
    return f"""WITH {TYPED_CONDITIONS_CTE},
{merge_cte('merged', 'typed_conditions', ['person_id', 'condition_concept_id'], window, zero_split)}
SELECT person_id, condition_concept_id, era_start_date AS condition_era_start_date,
       era_end_date AS condition_era_end_date, CAST(sum(record_count) AS BIGINT) AS condition_occurrence_count
FROM merged
GROUP BY person_id, condition_concept_id, era_start_date, era_end_date"""


def _dose_era_sql(zero_split: bool = True) -> str:
    return f"""WITH {INGREDIENT_EXPOSURES_CTE},
{merge_cte('merged', 'ingredient_exposures', ['person_id', 'ingredient_concept_id', 'unit_concept_id', 'dose_value'], 30, zero_split)}
SELECT DISTINCT person_id, ingredient_concept_id AS drug_concept_id, unit_concept_id, dose_value,
       era_start_date AS dose_era_start_date, era_end_date AS dose_era_end_date
FROM merged"""


def _drug_era_cte(name: str = "drug_eras", stockpile: bool = False, window: int = 30, per_ingredient: bool = False,
                  exposures: str = "ingredient_exposures") -> str:
    keys = ["person_id", "ingredient_concept_id"] + ([] if per_ingredient else ["unit_concept_id", "dose_value"])
    gap = "gap_days_stockpile" if stockpile else "gap_days_non_stockpile"
    return f"""{merge_cte(name + '_merged', exposures, keys, window)},
{name} AS (
  SELECT person_id, ingredient_concept_id AS drug_concept_id, era_start_date AS drug_era_start_date,
         era_end_date AS drug_era_end_date, CAST(sum(record_count) AS BIGINT) AS drug_exposure_count,
         CAST(sum({gap}) AS BIGINT) AS gap_days
  FROM {name}_merged
  GROUP BY person_id, ingredient_concept_id, era_start_date, era_end_date
)"""


def _over_drug_eras(select: str) -> str:
    return f"""WITH {INGREDIENT_EXPOSURES_CTE},
{_drug_era_cte()}
{select}"""


TYPED_CONDITIONS_SQL = f"WITH {TYPED_CONDITIONS_CTE}\nSELECT * FROM typed_conditions"

TYPED_EXPOSURES_SQL = f"WITH {TYPED_EXPOSURES_CTE}\nSELECT * FROM typed_exposures"

QUARANTINE_CONDITIONS_SQL = f"""WITH r AS (
  SELECT condition_occurrence_id, person_id, condition_start_date, condition_end_date,
         {valid_date('condition_start_date')} AS s0, {valid_date('condition_end_date')} AS e0
  FROM condition_occurrence
)
SELECT condition_occurrence_id, person_id, condition_start_date, condition_end_date,
       CASE WHEN s0 IS NULL THEN 'invalid_start'
            WHEN condition_end_date IS NOT NULL AND e0 IS NULL THEN 'invalid_end'
            WHEN COALESCE(e0, s0 + 1) < s0 THEN 'end_before_start' END AS reason
FROM r
WHERE s0 IS NULL OR (condition_end_date IS NOT NULL AND e0 IS NULL) OR COALESCE(e0, s0 + 1) < s0"""

QUARANTINE_EXPOSURES_SQL = f"""WITH r AS (
  SELECT drug_exposure_id, person_id, drug_exposure_start_date, drug_exposure_end_date, days_supply,
         {valid_date('drug_exposure_start_date')} AS s0, {valid_date('drug_exposure_end_date')} AS e0
  FROM drug_exposure
),
x AS (SELECT *, COALESCE(e0, s0 + days_supply, s0 + 1) AS end_date FROM r)
SELECT drug_exposure_id, person_id, drug_exposure_start_date, drug_exposure_end_date, days_supply,
       CASE WHEN s0 IS NULL THEN 'invalid_start'
            WHEN drug_exposure_end_date IS NOT NULL AND e0 IS NULL THEN 'invalid_end'
            WHEN end_date < s0 THEN 'end_before_start' END AS reason
FROM x
WHERE s0 IS NULL OR (drug_exposure_end_date IS NOT NULL AND e0 IS NULL) OR end_date < s0"""

RXNORM_INGREDIENTS_SQL = """SELECT concept_id, concept_name, invalid_reason FROM concept
WHERE vocabulary_id = 'RxNorm' AND concept_class_id = 'Ingredient'"""

INGREDIENT_DESCENDANTS_SQL = f"""WITH {INGREDIENT_MAP_CTE}
SELECT ancestor_concept_id, descendant_concept_id, min_levels_of_separation FROM ingredient_pairs"""

DRUG_INGREDIENT_MAP_SQL = f"WITH {INGREDIENT_MAP_CTE}\nSELECT * FROM ingredient_map"

INGREDIENT_EXPOSURES_SQL = f"WITH {INGREDIENT_EXPOSURES_CTE}\nSELECT * FROM ingredient_exposures"

MULTI_INGREDIENT_DRUGS_SQL = f"""WITH {INGREDIENT_MAP_CTE},
multi AS (
  SELECT descendant_concept_id AS drug_concept_id, CAST(count(DISTINCT ancestor_concept_id) AS BIGINT) AS n_ingredients,
         max(ancestor_concept_id) AS kept_ingredient_id
  FROM ingredient_pairs GROUP BY descendant_concept_id HAVING count(DISTINCT ancestor_concept_id) >= 2
),
vol AS (SELECT drug_concept_id, count(*) AS n FROM drug_exposure GROUP BY drug_concept_id)
SELECT m.drug_concept_id, m.n_ingredients, m.kept_ingredient_id, CAST(COALESCE(v.n, 0) AS BIGINT) AS exposure_rows
FROM multi m LEFT JOIN vol v ON m.drug_concept_id = v.drug_concept_id"""

UNMAPPED_DRUG_REPORT_SQL = f"""WITH {INGREDIENT_MAP_CTE},
vol AS (
  SELECT drug_concept_id, CAST(count(*) AS BIGINT) AS exposure_rows, CAST(count(DISTINCT person_id) AS BIGINT) AS persons
  FROM drug_exposure GROUP BY drug_concept_id
)
SELECT v.drug_concept_id, v.exposure_rows, v.persons,
       EXISTS (SELECT 1 FROM concept c WHERE c.concept_id = v.drug_concept_id) AS in_concept
FROM vol v
WHERE v.drug_concept_id NOT IN (SELECT drug_concept_id FROM ingredient_map)"""

EXPOSURE_END_SOURCES_SQL = f"""WITH {TYPED_EXPOSURES_CTE}
SELECT end_source, CAST(count(*) AS BIGINT) AS rows,
       CAST(sum(CASE WHEN end_date = start_date THEN 1 ELSE 0 END) AS BIGINT) AS zero_length_rows
FROM typed_exposures GROUP BY end_source"""

DOSE_UNIT_PROFILE_SQL = f"""WITH {INGREDIENT_EXPOSURES_CTE}
SELECT ingredient_concept_id, unit_concept_id, dose_value, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(DISTINCT person_id) AS BIGINT) AS persons
FROM ingredient_exposures GROUP BY ingredient_concept_id, unit_concept_id, dose_value"""

DEDUPE_CONDITION_OCCURRENCE_SQL = "SELECT DISTINCT * FROM condition_occurrence"

DEDUPE_DRUG_EXPOSURE_SQL = "SELECT DISTINCT * FROM drug_exposure"

CONDITION_INTERVAL_MERGE_SQL = f"""WITH {TYPED_CONDITIONS_CTE},
{merge_cte('merged', 'typed_conditions', ['person_id', 'condition_concept_id'])}
SELECT * FROM merged"""

CONDITION_ERA_SQL = _condition_era_sql()

CONDITION_ERA_NO_ZERO_SPLIT_SQL = _condition_era_sql(zero_split=False)


def condition_era_custom_window_sql(window: int) -> str:
    return _condition_era_sql(window=window)


DOSE_ERA_SQL = _dose_era_sql()

DOSE_ERA_NO_ZERO_SPLIT_SQL = _dose_era_sql(zero_split=False)

DRUG_ERA_NON_STOCKPILE_SQL = _over_drug_eras("SELECT * FROM drug_eras")

DRUG_ERA_STOCKPILE_SQL = f"""WITH {INGREDIENT_EXPOSURES_CTE},
{_drug_era_cte(stockpile=True)}
SELECT * FROM drug_eras"""


def drug_era_custom_window_sql(window: int) -> str:
    return f"""WITH {INGREDIENT_EXPOSURES_CTE},
{_drug_era_cte(window=window)}
SELECT * FROM drug_eras"""


DRUG_ERA_PER_INGREDIENT_SQL = f"""WITH {INGREDIENT_EXPOSURES_CTE},
{_drug_era_cte(per_ingredient=True)}
SELECT * FROM drug_eras"""

DRUG_ERA_ALL_INGREDIENTS_SQL = f"""WITH {TYPED_EXPOSURES_CTE},{INGREDIENT_MAP_CTE},
all_exposures AS (
  SELECT t.drug_exposure_id, t.person_id, p.ancestor_concept_id AS ingredient_concept_id, t.unit_concept_id,
         t.dose_value, t.start_date, t.end_date
  FROM typed_exposures t JOIN (SELECT DISTINCT ancestor_concept_id, descendant_concept_id FROM ingredient_pairs) p
    ON t.drug_concept_id = p.descendant_concept_id
),
{_drug_era_cte(exposures='all_exposures')}
SELECT * FROM drug_eras"""

STOCKPILE_GAP_COMPARISON_SQL = f"""WITH {INGREDIENT_EXPOSURES_CTE},
{_drug_era_cte('ns')},
{_drug_era_cte('sp', stockpile=True)}
SELECT ns.person_id, ns.drug_concept_id, ns.drug_era_start_date, ns.drug_era_end_date, ns.drug_exposure_count,
       ns.gap_days AS gap_days_non_stockpile, sp.gap_days AS gap_days_stockpile
FROM ns JOIN sp USING (person_id, drug_concept_id, drug_era_start_date, drug_era_end_date)"""

INGREDIENT_ERA_SUMMARY_SQL = _over_drug_eras("""SELECT drug_concept_id, CAST(count(DISTINCT person_id) AS BIGINT) AS persons,
       CAST(count(*) AS BIGINT) AS eras, CAST(sum(drug_exposure_count) AS BIGINT) AS exposures,
       CAST(sum(date_diff('day', drug_era_start_date, drug_era_end_date)) AS BIGINT) AS era_days,
       CAST(sum(gap_days) AS BIGINT) AS gap_days,
       sum(date_diff('day', drug_era_start_date, drug_era_end_date)) / count(*) AS mean_era_days
FROM drug_eras GROUP BY drug_concept_id""")

CONDITION_ERA_SUMMARY_SQL = f"""WITH ce AS ({CONDITION_ERA_SQL})
SELECT condition_concept_id, CAST(count(DISTINCT person_id) AS BIGINT) AS persons, CAST(count(*) AS BIGINT) AS eras,
       CAST(sum(condition_occurrence_count) AS BIGINT) AS records,
       CAST(sum(date_diff('day', condition_era_start_date, condition_era_end_date)) AS BIGINT) AS era_days,
       sum(date_diff('day', condition_era_start_date, condition_era_end_date)) / count(*) AS mean_era_days
FROM ce GROUP BY condition_concept_id"""

DRUG_ERA_LENGTH_HISTOGRAM_SQL = _over_drug_eras("""SELECT drug_concept_id,
       CAST(least(30 * floor(date_diff('day', drug_era_start_date, drug_era_end_date) / 30), 360) AS INTEGER) AS bucket_start_days,
       CAST(count(*) AS BIGINT) AS eras, CAST(count(DISTINCT person_id) AS BIGINT) AS persons
FROM drug_eras GROUP BY 1, 2""")

CONCURRENT_INGREDIENTS_SQL = _over_drug_eras(""",
days AS (
  SELECT DISTINCT person_id, drug_concept_id, unnest(generate_series(drug_era_start_date, drug_era_end_date, INTERVAL 1 DAY))::DATE AS day
  FROM drug_eras
),
per_day AS (SELECT person_id, day, count(*) AS n FROM days GROUP BY person_id, day),
ranked AS (
  SELECT person_id, day, n, row_number() OVER (PARTITION BY person_id ORDER BY n DESC, day) AS r FROM per_day
)
SELECT person_id, CAST(n AS BIGINT) AS max_ingredients, day AS first_day FROM ranked WHERE r = 1""")

DRUG_CONDITION_OVERLAP_SQL = f"""WITH {INGREDIENT_EXPOSURES_CTE},
{_drug_era_cte()},
{TYPED_CONDITIONS_CTE},
{merge_cte('cmerged', 'typed_conditions', ['person_id', 'condition_concept_id'])},
ce AS (
  SELECT DISTINCT person_id, condition_concept_id, era_start_date AS cs, era_end_date AS ce FROM cmerged
)
SELECT d.drug_concept_id, c.condition_concept_id, CAST(count(DISTINCT d.person_id) AS BIGINT) AS persons,
       CAST(count(*) AS BIGINT) AS pairs
FROM drug_eras d JOIN ce c ON d.person_id = c.person_id
  AND d.drug_era_start_date <= c.ce AND c.cs <= d.drug_era_end_date
GROUP BY 1, 2"""

MONTHLY_INGREDIENT_PREVALENCE_SQL = _over_drug_eras(""",
m AS (
  SELECT person_id, drug_concept_id,
         unnest(generate_series(date_trunc('month', drug_era_start_date), date_trunc('month', drug_era_end_date), INTERVAL 1 MONTH))::DATE AS month
  FROM drug_eras
)
SELECT drug_concept_id, month, CAST(count(DISTINCT person_id) AS BIGINT) AS persons, CAST(count(*) AS BIGINT) AS eras
FROM m GROUP BY 1, 2""")

FIRST_DRUG_ERA_SQL = _over_drug_eras(""",
r AS (
  SELECT *, row_number() OVER (PARTITION BY person_id, drug_concept_id ORDER BY drug_era_start_date, drug_era_end_date) AS rn,
         count(*) OVER (PARTITION BY person_id, drug_concept_id) AS n
  FROM drug_eras
)
SELECT person_id, drug_concept_id, drug_era_start_date AS first_start_date, drug_era_end_date AS first_end_date,
       drug_exposure_count AS first_exposures, CAST(n AS BIGINT) AS eras
FROM r WHERE rn = 1""")

DOSE_CHANGES_SQL = f"""WITH de AS ({DOSE_ERA_SQL}),
o AS (
  SELECT *, lag(unit_concept_id) OVER w AS from_unit, lag(dose_value) OVER w AS from_dose,
         row_number() OVER w AS pos
  FROM de
  WINDOW w AS (PARTITION BY person_id, drug_concept_id
               ORDER BY dose_era_start_date, dose_era_end_date, unit_concept_id NULLS FIRST, dose_value COLLATE "binary" NULLS FIRST)
)
SELECT person_id, drug_concept_id, dose_era_start_date AS change_date, dose_era_end_date AS to_end_date,
       from_unit, from_dose, unit_concept_id AS to_unit, dose_value AS to_dose
FROM o
WHERE pos > 1 AND NOT (from_unit IS NOT DISTINCT FROM unit_concept_id AND from_dose IS NOT DISTINCT FROM dose_value)"""

PERSON_ERA_COUNTS_SQL = f"""WITH ce AS ({CONDITION_ERA_SQL}),
de AS ({DOSE_ERA_SQL}),
ge AS ({DRUG_ERA_NON_STOCKPILE_SQL}),
u AS (
  SELECT person_id, 1 AS c, 0 AS d, 0 AS g FROM ce
  UNION ALL SELECT person_id, 0, 1, 0 FROM de
  UNION ALL SELECT person_id, 0, 0, 1 FROM ge
)
SELECT person_id, CAST(sum(c) AS BIGINT) AS condition_eras, CAST(sum(d) AS BIGINT) AS dose_eras,
       CAST(sum(g) AS BIGINT) AS drug_eras
FROM u GROUP BY person_id"""

TOP_INGREDIENTS_BY_PERSONS_SQL = f"""WITH {INGREDIENT_EXPOSURES_CTE},
per AS (
  SELECT ingredient_concept_id, CAST(count(DISTINCT person_id) AS BIGINT) AS persons, CAST(count(*) AS BIGINT) AS exposures
  FROM ingredient_exposures GROUP BY ingredient_concept_id
),
r AS (SELECT *, CAST(row_number() OVER (ORDER BY persons DESC, ingredient_concept_id) AS INTEGER) AS rank FROM per)
SELECT rank, ingredient_concept_id, persons, exposures FROM r WHERE rank <= 100"""

APPROX_PERSONS_PER_INGREDIENT_SQL = _over_drug_eras("""SELECT drug_concept_id, CAST(count(DISTINCT person_id) AS DOUBLE) AS persons_estimate
FROM drug_eras GROUP BY drug_concept_id""")

APPROX_FREQUENT_CONDITIONS_SQL = """WITH per AS (SELECT condition_concept_id, count(*) AS n FROM condition_occurrence GROUP BY 1)
SELECT condition_concept_id, CAST(n AS DOUBLE) AS rows_estimate FROM per
WHERE n >= 0.01 * (SELECT count(*) FROM condition_occurrence)"""


def active_drug_eras_on_date_sql(as_of: str) -> str:
    return _over_drug_eras(f"""SELECT person_id, drug_concept_id, drug_era_start_date, drug_era_end_date,
       CAST(date_diff('day', drug_era_start_date, DATE '{as_of}') AS INTEGER) AS days_on
FROM drug_eras WHERE drug_era_start_date <= DATE '{as_of}' AND drug_era_end_date >= DATE '{as_of}'""")


INTERVAL_TIMELINES_SQL = f"""WITH {TYPED_CONDITIONS_CTE}
SELECT person_id, condition_concept_id,
       list({{'start_date': start_date, 'end_date': end_date}} ORDER BY start_date, end_date) AS intervals,
       CAST(count(*) AS BIGINT) AS n_intervals
FROM typed_conditions GROUP BY person_id, condition_concept_id"""

PERSON_DRUG_TIMELINE_SQL = _over_drug_eras("""SELECT person_id,
       list({'drug_concept_id': drug_concept_id, 'start_date': drug_era_start_date, 'end_date': drug_era_end_date,
             'exposures': drug_exposure_count, 'gap_days': gap_days}
            ORDER BY drug_era_start_date, drug_era_end_date, drug_concept_id) AS eras,
       CAST(count(*) AS BIGINT) AS n_eras
FROM drug_eras GROUP BY person_id""")

ERA_RECONCILIATION_SQL = f"""WITH {TYPED_CONDITIONS_CTE},
{INGREDIENT_EXPOSURES_CTE.lstrip()},
{_drug_era_cte('ns')},
{_drug_era_cte('sp', stockpile=True)},
ce AS ({CONDITION_ERA_SQL}),
de AS ({DOSE_ERA_SQL})
SELECT 'condition_era' AS table_name, (SELECT CAST(count(*) AS BIGINT) FROM typed_conditions) AS input_records,
       (SELECT CAST(sum(condition_occurrence_count) AS BIGINT) FROM ce) AS counted_records,
       (SELECT CAST(count(*) AS BIGINT) FROM ce) AS eras
UNION ALL
SELECT 'dose_era', (SELECT count(*) FROM ingredient_exposures), NULL, (SELECT count(*) FROM de)
UNION ALL
SELECT 'drug_era_non_stockpile', (SELECT count(*) FROM ingredient_exposures), (SELECT sum(drug_exposure_count) FROM ns),
       (SELECT count(*) FROM ns)
UNION ALL
SELECT 'drug_era_stockpile', (SELECT count(*) FROM ingredient_exposures), (SELECT sum(drug_exposure_count) FROM sp),
       (SELECT count(*) FROM sp)"""


def _landed_sql(prefix: str, n_fields: int, names: list[str]) -> str:
    cols = ",\n       ".join(f"NULLIF(f[{i + 1}], '') AS {n}" for i, n in enumerate(names))
    return f"""WITH s AS (
  SELECT file_name, line_no, string_split(regexp_replace(line, '\\r$', ''), ',') AS f
  FROM landing_lines
  WHERE starts_with(file_name, '{prefix}') AND line_no > 1
)
SELECT file_name, line_no,
       {cols}
FROM s WHERE len(f) = {n_fields}"""


CONDITION_NAMES = [
    "condition_occurrence_id", "person_id", "condition_concept_id", "condition_start_date", "condition_end_date",
    "condition_type_concept_id", "stop_reason", "provider_id", "visit_occurrence_id", "condition_source_value",
    "condition_source_concept_id",
]
EXPOSURE_NAMES = [
    "drug_exposure_id", "person_id", "drug_concept_id", "drug_exposure_start_date", "drug_exposure_end_date",
    "drug_type_concept_id", "stop_reason", "refills", "quantity", "days_supply", "sig", "route_concept_id",
    "dose_value", "unit_concept_id", "provider_id", "visit_occurrence_id", "drug_source_value",
    "dose_unit_source_value",
]
CONDITION_TYPES = {
    "condition_occurrence_id": "BIGINT", "person_id": "BIGINT", "condition_concept_id": "BIGINT",
    "condition_type_concept_id": "BIGINT", "provider_id": "BIGINT", "visit_occurrence_id": "BIGINT",
    "condition_source_concept_id": "BIGINT",
}
EXPOSURE_TYPES = {
    "drug_exposure_id": "BIGINT", "person_id": "BIGINT", "drug_concept_id": "BIGINT", "drug_type_concept_id": "BIGINT",
    "refills": "INTEGER", "quantity": "DOUBLE", "days_supply": "INTEGER", "route_concept_id": "BIGINT",
    "unit_concept_id": "BIGINT", "provider_id": "BIGINT", "visit_occurrence_id": "BIGINT",
}

LOAD_CONDITION_CSV_SQL = _landed_sql("CDM_CONDITION_OCCURRENCE", 11, CONDITION_NAMES)

LOAD_EXPOSURE_CSV_SQL = _landed_sql("CDM_DRUG_EXPOSURE", 18, EXPOSURE_NAMES)

MALFORMED_LINE_REPORT_SQL = """WITH s AS (
  SELECT file_name, len(string_split(regexp_replace(line, '\\r$', ''), ',')) AS n,
         CASE WHEN starts_with(file_name, 'CDM_CONDITION_OCCURRENCE') THEN 11
              WHEN starts_with(file_name, 'CDM_DRUG_EXPOSURE') THEN 18 END AS expected
  FROM landing_lines WHERE line_no > 1
)
SELECT file_name, CAST(count(*) AS BIGINT) AS data_lines,
       CAST(sum(CASE WHEN n = expected THEN 1 ELSE 0 END) AS BIGINT) AS kept_lines,
       CAST(sum(CASE WHEN n = expected THEN 0 ELSE 1 END) AS BIGINT) AS dropped_lines
FROM s GROUP BY file_name"""


def _upsert_sql(landed_sql: str, table: str, id_col: str, names: list[str], types: dict[str, str],
                concept: str, type_concept: str, start: str, end: str) -> str:
    checks = [f"{id_col} IS NOT NULL", "person_id IS NOT NULL", f"{concept} IS NOT NULL", f"{type_concept} IS NOT NULL"]
    for c, t in types.items():
        if t == "DOUBLE":
            checks.append(f"({c} IS NULL OR (regexp_full_match({c}, '-?([0-9]+([.][0-9]*)?|[.][0-9]+)') AND TRY_CAST({c} AS DOUBLE) IS NOT NULL))")
        else:
            checks.append(f"({c} IS NULL OR (regexp_full_match({c}, '-?[0-9]+') AND TRY_CAST({c} AS {t}) IS NOT NULL))")
    checks.append(f"{valid_date(start)} IS NOT NULL")
    checks.append(f"({end} IS NULL OR {valid_date(end)} IS NOT NULL)")
    typed = ", ".join(f"CAST({c} AS {types[c]}) AS {c}" if c in types else c for c in names)
    cols = ", ".join(names)
    return f"""WITH landed AS ({landed_sql}),
loadable AS (SELECT file_name, line_no, {typed} FROM landed WHERE {' AND '.join(checks)}),
winners AS (
  SELECT {cols} FROM (
    SELECT *, row_number() OVER (PARTITION BY {id_col} ORDER BY file_name DESC, line_no DESC) AS rn FROM loadable
  ) WHERE rn = 1
)
SELECT {cols} FROM {table} WHERE {id_col} NOT IN (SELECT {id_col} FROM winners)
UNION ALL
SELECT {cols} FROM winners"""


UPSERT_LANDING_CONDITIONS_SQL = _upsert_sql(
    LOAD_CONDITION_CSV_SQL, "condition_occurrence", "condition_occurrence_id", CONDITION_NAMES, CONDITION_TYPES,
    "condition_concept_id", "condition_type_concept_id", "condition_start_date", "condition_end_date",
)

UPSERT_LANDING_EXPOSURES_SQL = _upsert_sql(
    LOAD_EXPOSURE_CSV_SQL, "drug_exposure", "drug_exposure_id", EXPOSURE_NAMES, EXPOSURE_TYPES,
    "drug_concept_id", "drug_type_concept_id", "drug_exposure_start_date", "drug_exposure_end_date",
)

_CHANGE_IMAGE = ["person_id", "drug_concept_id", "drug_exposure_start_date", "drug_exposure_end_date",
                 "days_supply", "dose_value", "unit_concept_id"]

COUNTED_CHANGES_CTE = """
counted AS (
  SELECT * REPLACE (upper(trim(op)) AS op) FROM exposure_updates WHERE upper(trim(op)) IN ('I', 'U', 'D')
)"""

APPLIED_EXPOSURES_CTE = f"""{COUNTED_CHANGES_CTE},
win AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY drug_exposure_id ORDER BY changed_at DESC, change_id DESC) AS rn FROM counted
  ) WHERE rn = 1
),
base AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY drug_exposure_id ORDER BY
      {', '.join(c + ' DESC NULLS LAST' for c in EXPOSURE_NAMES[1:])}) AS rn FROM drug_exposure
  ) WHERE rn = 1
),
applied AS (
  SELECT {', '.join(
      'COALESCE(b.drug_exposure_id, w.drug_exposure_id) AS drug_exposure_id' if c == 'drug_exposure_id'
      else (f'CASE WHEN w.op IS NOT NULL THEN w.{c} ELSE b.{c} END AS {c}' if c in _CHANGE_IMAGE else f'b.{c} AS {c}')
      for c in EXPOSURE_NAMES)}
  FROM base b FULL OUTER JOIN win w ON b.drug_exposure_id = w.drug_exposure_id
  WHERE w.op IS NULL OR w.op <> 'D'
)"""

APPLY_EXPOSURE_CHANGES_SQL = f"WITH {APPLIED_EXPOSURES_CTE}\nSELECT * FROM applied"

CHANGED_PERSONS_SQL = f"""WITH {COUNTED_CHANGES_CTE},
t AS (
  SELECT person_id, change_id FROM counted WHERE person_id IS NOT NULL
  UNION ALL
  SELECT d.person_id, c.change_id FROM counted c JOIN drug_exposure d ON c.drug_exposure_id = d.drug_exposure_id
)
SELECT person_id, CAST(count(DISTINCT change_id) AS BIGINT) AS n_changes FROM t GROUP BY person_id"""

INCREMENTAL_DRUG_ERA_REFRESH_SQL = f"""WITH {APPLIED_EXPOSURES_CTE},
drug_exposure_applied AS (SELECT * FROM applied),
{INGREDIENT_EXPOSURES_CTE.replace('FROM drug_exposure', 'FROM drug_exposure_applied')},
{_drug_era_cte()}
SELECT * FROM drug_eras"""

INGREDIENT_MAP_REUSE_SQL = DRUG_INGREDIENT_MAP_SQL


def _export_sql(era_sql: str, id_col: str, order: str, cols: list[str]) -> str:
    rendered = []
    for c in cols:
        if c.endswith("_date"):
            rendered.append(f"strftime({c}, '%Y%m%d') AS {c}")
        else:
            rendered.append(f"COALESCE(CAST({c} AS VARCHAR), '') AS {c}")
    return f"""WITH eras AS ({era_sql})
SELECT CAST(row_number() OVER (ORDER BY {order}) - 1 AS VARCHAR) AS {id_col}, {', '.join(rendered)}
FROM eras"""


EXPORT_CONDITION_ERA_CSV_SQL = _export_sql(
    CONDITION_ERA_SQL, "condition_occurrence_id",
    "person_id, condition_concept_id, condition_era_start_date DESC, condition_era_end_date",
    ["person_id", "condition_concept_id", "condition_era_start_date", "condition_era_end_date", "condition_occurrence_count"],
)

EXPORT_DOSE_ERA_CSV_SQL = _export_sql(
    DOSE_ERA_SQL, "dose_era_id",
    "person_id, drug_concept_id, dose_era_start_date DESC, dose_era_end_date, unit_concept_id NULLS FIRST, "
    "dose_value COLLATE \"binary\" NULLS FIRST",
    ["person_id", "drug_concept_id", "unit_concept_id", "dose_value", "dose_era_start_date", "dose_era_end_date"],
)

EXPORT_DRUG_ERA_NON_STOCKPILE_CSV_SQL = _export_sql(
    DRUG_ERA_NON_STOCKPILE_SQL, "drug_era_id",
    "person_id, drug_concept_id, drug_era_start_date DESC, drug_era_end_date",
    ["person_id", "drug_concept_id", "drug_era_start_date", "drug_era_end_date", "drug_exposure_count", "gap_days"],
)

EXPORT_DRUG_ERA_STOCKPILE_CSV_SQL = _export_sql(
    DRUG_ERA_STOCKPILE_SQL, "drug_era_id",
    "person_id, drug_concept_id, drug_era_start_date DESC, drug_era_end_date",
    ["person_id", "drug_concept_id", "drug_era_start_date", "drug_era_end_date", "drug_exposure_count", "gap_days"],
)

BUILD_ALL_ERAS_SQL = f"""SELECT 'condition_era' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM ({CONDITION_ERA_SQL})
UNION ALL SELECT 'dose_era', count(*) FROM ({DOSE_ERA_SQL})
UNION ALL SELECT 'drug_era_non_stockpile', count(*) FROM ({DRUG_ERA_NON_STOCKPILE_SQL})
UNION ALL SELECT 'drug_era_stockpile', count(*) FROM ({DRUG_ERA_STOCKPILE_SQL})"""

LANDING_LINE_STATUS_SQL = """WITH s AS (
  SELECT file_name, line_no, string_split(regexp_replace(line, '\\r$', ''), ',') AS f,
         CASE WHEN starts_with(file_name, 'CDM_CONDITION_OCCURRENCE') THEN 'condition'
              WHEN starts_with(file_name, 'CDM_DRUG_EXPOSURE') THEN 'exposure' END AS kind,
         CASE WHEN starts_with(file_name, 'CDM_CONDITION_OCCURRENCE') THEN 11
              WHEN starts_with(file_name, 'CDM_DRUG_EXPOSURE') THEN 18 END AS expected
  FROM landing_lines
),
c AS (
  SELECT *, CASE WHEN line_no = 1 THEN 'header' WHEN len(f) = expected THEN 'kept' ELSE 'dropped' END AS status FROM s
)
SELECT file_name, line_no, kind, status,
       CASE WHEN status = 'kept' THEN list_transform(f, lambda x: NULLIF(x, '')) END AS fields
FROM c"""

DRUG_ERA_COVERAGE_SQL = _over_drug_eras(""",
days AS (
  SELECT DISTINCT person_id, drug_concept_id,
         unnest(generate_series(drug_era_start_date, drug_era_end_date, INTERVAL 1 DAY))::DATE AS day
  FROM drug_eras
),
agg AS (
  SELECT person_id, drug_concept_id, min(day) AS first_start_date, max(day) AS last_end_date,
         CAST(count(*) AS BIGINT) AS covered_days
  FROM days GROUP BY person_id, drug_concept_id
)
SELECT person_id, drug_concept_id, first_start_date, last_end_date,
       CAST(date_diff('day', first_start_date, last_end_date) + 1 AS BIGINT) AS span_days, covered_days,
       covered_days / (date_diff('day', first_start_date, last_end_date) + 1) AS coverage
FROM agg""")

CONDITION_GROUP_ERA_SQL = f"""WITH {TYPED_CONDITIONS_CTE},
grouped AS (
  SELECT t.person_id, g.ancestor_concept_id AS condition_group_concept_id, t.start_date, t.end_date
  FROM typed_conditions t
  JOIN (SELECT DISTINCT ancestor_concept_id, descendant_concept_id FROM concept_ancestor
        WHERE min_levels_of_separation >= 1) g
    ON t.condition_concept_id = g.descendant_concept_id
),
{merge_cte('merged', 'grouped', ['person_id', 'condition_group_concept_id'])}
SELECT person_id, condition_group_concept_id, era_start_date AS condition_era_start_date,
       era_end_date AS condition_era_end_date, CAST(sum(record_count) AS BIGINT) AS condition_occurrence_count
FROM merged
GROUP BY person_id, condition_group_concept_id, era_start_date, era_end_date"""


def _over(sql: str, tables: dict[str, str]) -> str:
    """``sql`` over other tables in place of those it names."""
    for name, other in tables.items():
        sql = re.sub(rf"\b{name}\b", other, sql)
    return sql


def _all_eras_sql(tables: dict[str, str]) -> str:
    measures = "drug_exposure_count AS record_count, gap_days"
    span = "drug_era_start_date AS start_date, drug_era_end_date AS end_date"
    return f"""
  SELECT 'condition_era' AS table_name, person_id, condition_concept_id AS concept_id, NULL::BIGINT AS unit_concept_id,
         NULL::VARCHAR AS dose_value, condition_era_start_date AS start_date, condition_era_end_date AS end_date,
         condition_occurrence_count AS record_count, NULL::BIGINT AS gap_days FROM ({_over(CONDITION_ERA_SQL, tables)})
  UNION ALL SELECT 'dose_era', person_id, drug_concept_id, unit_concept_id, dose_value, dose_era_start_date,
         dose_era_end_date, NULL, NULL FROM ({_over(DOSE_ERA_SQL, tables)})
  UNION ALL SELECT 'drug_era_non_stockpile', person_id, drug_concept_id, NULL, NULL, {span}, {measures}
  FROM ({_over(DRUG_ERA_NON_STOCKPILE_SQL, tables)})
  UNION ALL SELECT 'drug_era_stockpile', person_id, drug_concept_id, NULL, NULL, {span}, {measures}
  FROM ({_over(DRUG_ERA_STOCKPILE_SQL, tables)})"""


TAKE_IN_DELIVERY_SQL = f"""WITH new_conditions AS ({UPSERT_LANDING_CONDITIONS_SQL}),
upserted_exposures AS ({UPSERT_LANDING_EXPOSURES_SQL}),
changed_ids AS (SELECT drug_exposure_id FROM exposure_updates WHERE upper(trim(op)) IN ('I', 'U', 'D')),
new_exposures AS (
  SELECT * FROM upserted_exposures WHERE drug_exposure_id NOT IN (SELECT * FROM changed_ids)
  UNION ALL BY NAME
  SELECT * FROM ({_over(APPLY_EXPOSURE_CHANGES_SQL, {'drug_exposure': 'upserted_exposures'})})
  WHERE drug_exposure_id IN (SELECT * FROM changed_ids)
),
old_eras AS ({_all_eras_sql({})}),
new_eras AS ({_all_eras_sql({'condition_occurrence': 'new_conditions', 'drug_exposure': 'new_exposures'})})
SELECT coalesce(o.table_name, n.table_name) AS table_name, coalesce(o.person_id, n.person_id) AS person_id,
       coalesce(o.concept_id, n.concept_id) AS concept_id, coalesce(o.unit_concept_id, n.unit_concept_id) AS unit_concept_id,
       coalesce(o.dose_value, n.dose_value) AS dose_value, coalesce(o.start_date, n.start_date) AS start_date,
       coalesce(o.end_date, n.end_date) AS end_date,
       CASE WHEN o.table_name IS NULL THEN 'added' WHEN n.table_name IS NULL THEN 'removed' ELSE 'changed' END AS change,
       CAST(o.record_count AS BIGINT) AS old_record_count, CAST(n.record_count AS BIGINT) AS new_record_count,
       CAST(o.gap_days AS BIGINT) AS old_gap_days, CAST(n.gap_days AS BIGINT) AS new_gap_days
FROM old_eras o FULL JOIN new_eras n ON o.table_name = n.table_name AND o.person_id IS NOT DISTINCT FROM n.person_id
  AND o.concept_id = n.concept_id AND o.unit_concept_id IS NOT DISTINCT FROM n.unit_concept_id
  AND o.dose_value IS NOT DISTINCT FROM n.dose_value AND o.start_date = n.start_date AND o.end_date = n.end_date
WHERE o.table_name IS NULL OR n.table_name IS NULL OR o.record_count IS DISTINCT FROM n.record_count
  OR o.gap_days IS DISTINCT FROM n.gap_days"""
