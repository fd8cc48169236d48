"""DuckDB SQL stating what profiling jobs return (views named after the
tables); the tests compare each job with its statement."""

# columns of the house-sales table in order, with the floating ones (NaN is missing)
HOMES_COLUMNS = ["home_id", "sold_at", "neighborhood", "zoning", "lot_area", "lot_frontage",
                 "living_area", "basement_area", "year_built", "year_remodeled", "overall_quality",
                 "overall_condition", "bedrooms", "full_baths", "garage_cars", "garage_area",
                 "pool_area", "fireplace_quality", "sale_condition", "sale_price"]
HOMES_FLOATING = {"lot_area", "living_area", "basement_area", "garage_area", "pool_area",
                  "sale_price"}
# columns of the passenger manifest in order, with the floating ones
PASSENGER_COLUMNS = ["passenger_id", "survived", "pclass", "full_name", "sex", "age", "sibsp",
                     "parch", "ticket", "fare", "cabin", "embarked", "booked_at"]
PASSENGER_FLOATING = {"age", "fare"}


def _is_missing(c: str, floating: set[str]) -> str:
    return f"({c} IS NULL OR isnan({c}))" if c in floating else f"{c} IS NULL"


# rows and share per attrition value, null its own class
CLASS_BALANCE_SQL = """
SELECT CAST(attrition AS VARCHAR) AS class_value, count(*)::BIGINT AS rows,
       round(CAST(100.0 * count(*) AS DOUBLE) / (SELECT count(*) FROM staff), 2) AS pct
FROM staff GROUP BY attrition
"""

# one-row summary of the employee table (27 columns, 15 numeric)
DATASET_METADATA_SQL = """
WITH t AS (SELECT count(*) AS rows FROM staff),
m AS (SELECT list_sum([*COLUMNS(*)]) AS missing_cells
      FROM (SELECT count(*) - count(COLUMNS(*))
            FROM (SELECT * REPLACE (CASE WHEN isnan(monthly_income) THEN NULL
                                         ELSE monthly_income END AS monthly_income) FROM staff))),
d AS (SELECT count(*) AS distinct_rows FROM (SELECT DISTINCT * FROM staff))
SELECT t.rows::BIGINT AS rows, 27::INTEGER AS columns, m.missing_cells::BIGINT AS missing_cells,
       CASE WHEN t.rows > 0 THEN round(CAST(100.0 * m.missing_cells AS DOUBLE) / (t.rows * 27), 2)
            ELSE 0.0 END AS missing_pct,
       (t.rows - d.distinct_rows)::BIGINT AS duplicate_rows,
       15::INTEGER AS numeric_columns, 12::INTEGER AS other_columns
FROM t, m, d
"""

# passenger columns with missing values, most missing first
MISSING_PROFILE_SQL = """
WITH m AS (
""" + "\n  UNION ALL\n".join(
    f"  SELECT '{c}' AS column_name, count(*) FILTER (WHERE {_is_missing(c, PASSENGER_FLOATING)})"
    f" AS missing FROM passengers" for c in PASSENGER_COLUMNS) + """
), n AS (SELECT count(*) AS rows FROM passengers)
SELECT column_name, missing::BIGINT AS missing,
       round(CAST(100.0 * missing AS DOUBLE) / rows, 2) AS missing_pct,
       round(CAST(100.0 * missing AS DOUBLE) / rows, 2) > 40 AS flagged,
       row_number() OVER (ORDER BY missing DESC, column_name)::INTEGER AS rank
FROM m, n WHERE missing > 0
"""

# top 20 neighbourhoods by rows
VALUE_COUNTS_SQL = """
WITH c AS (SELECT neighborhood AS value, count(*) AS rows FROM homes
           WHERE neighborhood IS NOT NULL GROUP BY neighborhood),
r AS (SELECT value, rows, row_number() OVER (ORDER BY rows DESC, value) AS rank FROM c)
SELECT value, rows::BIGINT AS rows, rank::INTEGER AS rank,
       CAST(rows AS DOUBLE) / (SELECT count(neighborhood) FROM homes) AS share
FROM r WHERE rank <= 20
"""

# department by attrition counts over the full grid
CROSSTAB_SQL = """
WITH r AS (SELECT department, attrition FROM staff
           WHERE department IS NOT NULL AND attrition IS NOT NULL),
g AS (SELECT d.department, a.attrition FROM (SELECT DISTINCT department FROM r) d
      CROSS JOIN (SELECT DISTINCT attrition FROM r) a),
c AS (SELECT department, attrition, count(*) AS rows FROM r GROUP BY department, attrition)
SELECT g.department, g.attrition, coalesce(c.rows, 0)::BIGINT AS rows
FROM g LEFT JOIN c ON g.department = c.department AND g.attrition = c.attrition
"""

# forty equal-width sale-price bins, empty ones included
HISTOGRAM_BINS_SQL = """
WITH v AS (SELECT CASE WHEN isnan(sale_price) THEN NULL ELSE sale_price END AS x FROM homes),
s AS (SELECT min(x) AS lo, (max(x) - min(x)) / 40 AS w FROM v),
b AS (SELECT CASE WHEN s.w = 0 THEN 0 ELSE least(39, floor((x - s.lo) / s.w))::INTEGER END AS bin
      FROM v, s WHERE x IS NOT NULL),
g AS (SELECT range::INTEGER AS bin FROM range(40))
SELECT g.bin, s.lo + g.bin * s.w AS lower, s.lo + (g.bin + 1) * s.w AS upper,
       count(b.bin)::BIGINT AS rows
FROM g CROSS JOIN s LEFT JOIN b ON b.bin = g.bin
GROUP BY g.bin, s.lo, s.w
"""

# rows per pattern of missing house-sale columns
NULL_PATTERN_COUNTS_SQL = """
WITH p AS (
  SELECT concat_ws(',', """ + ", ".join(
    f"CASE WHEN {_is_missing(c, HOMES_FLOATING)} THEN '{c}' END" for c in HOMES_COLUMNS) + """) AS pattern,
         """ + " + ".join(
    f"CASE WHEN {_is_missing(c, HOMES_FLOATING)} THEN 1 ELSE 0 END" for c in HOMES_COLUMNS) + """ AS null_columns
  FROM homes)
SELECT pattern, null_columns::INTEGER AS null_columns, count(*)::BIGINT AS rows,
       CAST(count(*) AS DOUBLE) / (SELECT count(*) FROM homes) AS share
FROM p GROUP BY pattern, null_columns
"""

# least-squares spending score on income per gender as written
OLS_TRENDLINE_SQL = """
WITH r AS (SELECT gender, annual_income_k AS x, CAST(spending_score AS DOUBLE) AS y FROM shoppers
           WHERE annual_income_k IS NOT NULL AND NOT isnan(annual_income_k)
             AND spending_score IS NOT NULL)
SELECT gender, count(*)::BIGINT AS n,
       CASE WHEN count(*) >= 2 AND var_pop(x) > 0 THEN regr_slope(y, x) END AS slope,
       CASE WHEN count(*) >= 2 AND var_pop(x) > 0 THEN regr_intercept(y, x) END AS intercept,
       CASE WHEN count(*) >= 2 AND var_pop(x) > 0 AND var_pop(y) > 0 THEN power(corr(x, y), 2) END AS r2
FROM r GROUP BY gender
"""

# box-plot figures of sale price per neighbourhood
BOX_STATS_BY_SQL = """
WITH r AS (SELECT neighborhood AS g, sale_price AS x FROM homes
           WHERE sale_price IS NOT NULL AND NOT isnan(sale_price)),
q AS (SELECT g, count(*) AS n, min(x) AS mn, max(x) AS mx, quantile_cont(x, 0.25) AS q1,
             quantile_cont(x, 0.5) AS med, quantile_cont(x, 0.75) AS q3 FROM r GROUP BY g)
SELECT q.g AS neighborhood, q.n::BIGINT AS n, q.mn AS min, q.q1 AS q1, q.med AS median, q.q3 AS q3,
       q.mx AS max,
       min(r.x) FILTER (WHERE r.x >= q.q1 - 1.5 * (q.q3 - q.q1)) AS whisker_low,
       max(r.x) FILTER (WHERE r.x <= q.q3 + 1.5 * (q.q3 - q.q1)) AS whisker_high,
       count(*) FILTER (WHERE r.x < q.q1 - 1.5 * (q.q3 - q.q1)
                           OR r.x > q.q3 + 1.5 * (q.q3 - q.q1))::BIGINT AS outliers
FROM q JOIN r ON r.g IS NOT DISTINCT FROM q.g
GROUP BY q.g, q.n, q.mn, q.q1, q.med, q.q3, q.mx
"""
