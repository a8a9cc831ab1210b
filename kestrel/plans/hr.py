"""Staff analytics: current-row joins, salary statistics and history checks.

History tables (``dept_emp``, ``dept_manager``, ``salaries``) mark the
current row with ``to_date = 9999-01-01``. Exact repeated rows count once:
each job filters current rows first and then drops exact duplicates, so the
de-duplication shuffle only carries current rows. ``departments`` is a small
dimension; Spark broadcasts it by its measured size rather than by a hint.
"""

from __future__ import annotations

import uuid
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kestrel.operators.aggregates import (attach_total, count_by, describe, exact_mean_rounded, histogram,
                                          share_by, spread_stats, transpose_one_row)
from kestrel.session import fresh_path
from kestrel.sources.constrained import append_checked, create_table
from kestrel.sources.tables import read_table

CURRENT = date(9999, 1, 1)


def current_rows(df: DataFrame, end_col: str = "to_date") -> DataFrame:
    """Rows still valid: the end date is the 9999-01-01 sentinel."""
    return df.where(F.col(end_col) == F.lit(CURRENT))


def current_distinct(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Current rows of a history table with exact repeats removed."""
    return current_rows(read_table(spark, root, name)).dropDuplicates()


def years_since(col: str | Column, as_of: date | None = None) -> Column:
    """Difference of calendar years between ``as_of`` (default today) and a date."""
    c = F.col(col) if isinstance(col, str) else col
    ref = F.lit(as_of) if as_of is not None else F.current_date()
    return F.year(ref) - F.year(c)


def employee_count(spark: SparkSession, root: str) -> DataFrame:
    """Total number of employee records."""
    return read_table(spark, root, "employees").agg(F.count(F.lit(1)).alias("total_employees"))


def headcount(departments: DataFrame, members: DataFrame) -> DataFrame:
    """Distinct current members per department name, largest first."""
    return (members.join(departments, "dept_no")
                   .groupBy("dept_name").agg(F.count_distinct("emp_no").alias("employee_count"))
                   .orderBy(F.desc("employee_count"), F.asc("dept_name")))


def headcount_by_department(spark: SparkSession, root: str) -> DataFrame:
    """Current employees per department name, largest first."""
    return headcount(read_table(spark, root, "departments"),
                     current_distinct(spark, root, "dept_emp"))


def salary_by_department(spark: SparkSession, root: str) -> DataFrame:
    """Mean current salary per department over (membership, salary) pairs, highest first."""
    pairs = (current_distinct(spark, root, "dept_emp").select("emp_no", "dept_no")
             .join(read_table(spark, root, "departments"), "dept_no")
             .join(current_distinct(spark, root, "salaries").select("emp_no", "salary"), "emp_no"))
    return (pairs.groupBy("dept_name")
                 .agg(exact_mean_rounded(F.sum("salary"), F.count("salary")).alias("avg_salary"))
                 .orderBy(F.desc("avg_salary"), F.asc("dept_name")))


def gender_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Employees per gender value and each one's share of all rows."""
    return share_by(read_table(spark, root, "employees"), "gender",
                    count_name="employees", pct_name="pct")


def hires_by_year(spark: SparkSession, root: str) -> DataFrame:
    """Hires per calendar year, ascending."""
    emp = read_table(spark, root, "employees")
    return (count_by(emp.select(F.year("hire_date").alias("hire_year")), "hire_year", name="hires")
            .orderBy("hire_year"))


def hires_first_years(spark: SparkSession, root: str) -> DataFrame:
    """The ten earliest hire years with their hire counts."""
    return hires_by_year(spark, root).limit(10)


def current_managers(spark: SparkSession, root: str, as_of: date = date(2024, 6, 30)) -> DataFrame:
    """Current managers with full name, department, salary, start and years in post."""
    mgr = current_distinct(spark, root, "dept_manager")
    emp = read_table(spark, root, "employees").select("emp_no", "first_name", "last_name")
    dept = read_table(spark, root, "departments")
    sal = current_distinct(spark, root, "salaries").select("emp_no", "salary")
    joined = mgr.join(emp, "emp_no").join(dept, "dept_no").join(sal, "emp_no")
    return (joined.select("emp_no",
                          F.concat(F.col("first_name"), F.lit(" "), F.col("last_name"))
                          .alias("manager_name"),
                          "dept_name", F.col("salary").alias("current_salary"),
                          F.col("from_date").alias("manager_since"),
                          years_since("from_date", as_of).alias("years_as_manager"))
                  .orderBy("dept_name", "emp_no", "current_salary"))


def salary_stats(spark: SparkSession, root: str) -> DataFrame:
    """Spread of current salaries with population deviation and mean ± deviation."""
    stats = spread_stats(current_distinct(spark, root, "salaries"), "salary")
    return stats.select(F.col("count").alias("employee_count"),
                        F.col("min").cast("int").alias("min_salary"),
                        F.col("max").cast("int").alias("max_salary"),
                        F.col("mean").alias("avg_salary"),
                        F.col("stddev_pop").alias("stddev_salary"),
                        "lower_bound", "upper_bound")


def salary_stats_transposed(spark: SparkSession, root: str) -> DataFrame:
    """The salary statistics as (statistic, value) rows."""
    return transpose_one_row(salary_stats(spark, root))


def salary_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Current salaries in 50 equal-width bins, empty bins kept."""
    return histogram(spark, current_distinct(spark, root, "salaries"), "salary", 50,
                     count_name="salaries")


def salary_describe(spark: SparkSession, root: str) -> DataFrame:
    """Count, mean, sample deviation, min, quartiles and max of current salaries.

    Repeated rows are kept here, as the description is of the rows as stored.
    """
    cur = current_rows(read_table(spark, root, "salaries"))
    return describe(cur, ["salary"]).drop("feature")


def hr_current_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """One row per current employee: names, gender, hire date, departments, salary."""
    members = current_distinct(spark, root, "dept_emp").select("emp_no", "dept_no")
    dept = read_table(spark, root, "departments")
    per_emp = (members.join(dept, "dept_no", "left")
                      .groupBy("emp_no")
                      .agg(F.array_sort(F.collect_set("dept_name")).alias("dept_names")))
    sal = current_distinct(spark, root, "salaries")
    sal_per_emp = sal.groupBy("emp_no").agg(
        F.max(F.struct("from_date", "salary")).getField("salary").alias("current_salary"),
        F.count(F.lit(1)).alias("salary_rows"))
    emp = read_table(spark, root, "employees").select(
        "emp_no", "first_name", "last_name", "gender", "hire_date")
    return (per_emp.join(emp, "emp_no", "left").join(sal_per_emp, "emp_no", "left")
                   .select("emp_no", "first_name", "last_name", "gender", "hire_date",
                           "dept_names", "current_salary",
                           F.coalesce(F.col("salary_rows"), F.lit(0)).alias("salary_rows")))


def department_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per department, empty ones included: headcount, mean salary, managers."""
    dept = read_table(spark, root, "departments")
    members = current_distinct(spark, root, "dept_emp").select("dept_no", "emp_no").distinct()
    sal = current_distinct(spark, root, "salaries").select("emp_no", "salary")
    heads = members.groupBy("dept_no").agg(F.count(F.lit(1)).alias("headcount"))
    pay = (members.join(sal, "emp_no").groupBy("dept_no")
                  .agg(exact_mean_rounded(F.sum("salary"), F.count("salary")).alias("avg_salary")))
    mgrs = (current_distinct(spark, root, "dept_manager").groupBy("dept_no")
            .agg(F.count_distinct("emp_no").alias("managers")))
    return (dept.join(heads, "dept_no", "left").join(pay, "dept_no", "left")
                .join(mgrs, "dept_no", "left")
                .select("dept_no", "dept_name",
                        F.coalesce("headcount", F.lit(0)).cast("bigint").alias("headcount"),
                        "avg_salary",
                        F.coalesce("managers", F.lit(0)).cast("bigint").alias("managers")))


def salary_history_anomalies(spark: SparkSession, root: str) -> DataFrame:
    """Current staff with no or several current salaries, and leavers who still have one."""
    de = read_table(spark, root, "dept_emp")
    status = de.groupBy("emp_no").agg(
        F.max(F.col("to_date") == F.lit(CURRENT)).alias("is_current"))
    n = (current_distinct(spark, root, "salaries").groupBy("emp_no")
         .agg(F.count(F.lit(1)).alias("n")))
    j = status.join(n, "emp_no", "left").select(
        "emp_no", "is_current", F.coalesce("n", F.lit(0)).cast("bigint").alias("n"))
    issue = (F.when(F.col("is_current") & (F.col("n") == 0), F.lit("no current salary"))
              .when(F.col("is_current") & (F.col("n") >= 2), F.lit("several current salaries"))
              .when(~F.col("is_current") & (F.col("n") >= 1), F.lit("leaver with current salary")))
    return (j.select("emp_no", issue.alias("issue"), F.col("n").alias("current_salary_rows"))
             .where(F.col("issue").isNotNull()))


SALARY_TABLE_SCHEMA = T.StructType([
    T.StructField("emp_no", T.LongType(), False), T.StructField("salary", T.IntegerType(), False),
    T.StructField("from_date", T.DateType(), False), T.StructField("to_date", T.DateType(), False),
])
SALARY_KEY = ["emp_no", "from_date"]


def salaries_append_checked(spark: SparkSession, root: str) -> DataFrame:
    """Append salary history into a new typed table keyed on (emp_no, from_date)."""
    name = "salaries_checked_" + uuid.uuid4().hex[:10]
    create_table(spark, name, SALARY_TABLE_SCHEMA, fresh_path(spark, name))
    append_checked(spark, name, read_table(spark, root, "salaries"), SALARY_KEY,
                   [f.name for f in SALARY_TABLE_SCHEMA.fields],
                   fresh_path(spark, "salaries_quarantine"))
    return spark.table(name)


def salary_growth_by_department(spark: SparkSession, root: str) -> DataFrame:
    """Per department, the mean constant yearly rate at which its current members' salaries grew.

    A member's growth leads from the earliest to the latest salary; histories
    of under 365 days and salaries of 0 or less give none.
    """
    pay = F.struct("from_date", "salary")
    history = read_table(spark, root, "salaries").groupBy("emp_no").agg(
        F.min(pay).alias("first"), F.max(pay).alias("last"))
    days = F.date_diff("last.from_date", "first.from_date")
    rate = F.pow(F.col("last.salary") / F.col("first.salary"), F.lit(365) / days) - 1
    measured = (days >= 365) & (F.col("first.salary") > 0) & (F.col("last.salary") > 0)
    growth = history.select("emp_no", F.when(measured, rate).alias("growth"))
    members = current_rows(read_table(spark, root, "dept_emp")).select("dept_no", "emp_no").distinct()
    per_department = members.join(growth, "emp_no", "left").groupBy("dept_no").agg(
        F.count("*").alias("members"), F.count("growth").alias("measured"),
        (100 * F.avg("growth")).alias("growth_pct"))
    return (read_table(spark, root, "departments").join(per_department, "dept_no", "left")
            .select("dept_no", "dept_name", F.coalesce("members", F.lit(0).cast("long")).alias("members"),
                    F.coalesce("measured", F.lit(0).cast("long")).alias("measured"), "growth_pct"))


def department_headcount_history(spark: SparkSession, root: str) -> DataFrame:
    """Per department and calendar year: who joined, who left, and the headcount on 31 December.

    Memberships become one count of joins and leaves for each department and
    year; the running sum that gives the headcount has a row for each year only.
    """
    members = read_table(spark, root, "dept_emp").distinct()
    ended = F.when(F.col("to_date") != F.lit(CURRENT), F.year("to_date"))
    ran = (F.col("to_date") > F.col("from_date")).cast("int")  # others never count as present
    joins = members.select("dept_no", F.year("from_date").alias("year"), F.lit(1).alias("joined"),
                           F.lit(0).alias("left_count"), ran.alias("change"))
    leaves = members.select("dept_no", ended.alias("year"), F.lit(0).alias("joined"),
                            F.lit(1).alias("left_count"), (-ran).alias("change")).where("year is not null")
    counts = joins.unionByName(leaves).groupBy("dept_no", "year").agg(
        *[F.sum(c).alias(c) for c in ("joined", "left_count", "change")])
    span = members.agg(F.min(F.year("from_date")).alias("low"),
                       F.max(F.greatest(F.year("from_date"), ended)).alias("high"))
    years = (attach_total(read_table(spark, root, "departments"), span)
             .select("dept_no", "dept_name", F.explode(F.sequence("low", "high")).alias("year")))
    so_far = Window.partitionBy("dept_no").orderBy("year")
    return (years.join(counts, ["dept_no", "year"], "left").na.fill(0, ["joined", "left_count", "change"])
            .select("dept_no", "dept_name", "year", "joined", "left_count",
                    F.sum("change").over(so_far).alias("headcount")))


# Result SQL (DuckDB, tables registered as views under their names),
# stating what each job returns.

CURRENT_DEPT_EMP_SQL = "SELECT DISTINCT * FROM dept_emp WHERE to_date = DATE '9999-01-01'"
CURRENT_SALARIES_SQL = "SELECT DISTINCT * FROM salaries WHERE to_date = DATE '9999-01-01'"
CURRENT_DEPT_MANAGER_SQL = "SELECT DISTINCT * FROM dept_manager WHERE to_date = DATE '9999-01-01'"

EMPLOYEE_COUNT_SQL = "SELECT count(*) AS total_employees FROM employees"

HEADCOUNT_BY_DEPARTMENT_SQL = f"""
SELECT d.dept_name, count(DISTINCT e.emp_no) AS employee_count
FROM ({CURRENT_DEPT_EMP_SQL}) e JOIN departments d USING (dept_no)
GROUP BY d.dept_name ORDER BY employee_count DESC, d.dept_name
"""

SALARY_BY_DEPARTMENT_SQL = f"""
SELECT d.dept_name,
       CAST(floor((200 * sum(s.salary) + count(*)) / (2 * count(*))) / 100 AS DOUBLE) AS avg_salary
FROM ({CURRENT_DEPT_EMP_SQL}) e JOIN departments d USING (dept_no)
JOIN ({CURRENT_SALARIES_SQL}) s USING (emp_no)
GROUP BY d.dept_name ORDER BY avg_salary DESC, d.dept_name
"""

GENDER_DISTRIBUTION_SQL = """
SELECT gender, count(*) AS employees, 100.0 * count(*) / sum(count(*)) OVER () AS pct
FROM employees GROUP BY gender
"""

HIRES_BY_YEAR_SQL = """
SELECT CAST(year(hire_date) AS INTEGER) AS hire_year, count(*) AS hires
FROM employees GROUP BY hire_year ORDER BY hire_year
"""

HIRES_FIRST_YEARS_SQL = f"SELECT * FROM ({HIRES_BY_YEAR_SQL}) ORDER BY hire_year LIMIT 10"

CURRENT_MANAGERS_SQL = f"""
SELECT m.emp_no, e.first_name || ' ' || e.last_name AS manager_name, d.dept_name,
       s.salary AS current_salary, m.from_date AS manager_since,
       CAST(2024 - year(m.from_date) AS INTEGER) AS years_as_manager
FROM ({CURRENT_DEPT_MANAGER_SQL}) m JOIN employees e USING (emp_no)
JOIN departments d USING (dept_no) JOIN ({CURRENT_SALARIES_SQL}) s USING (emp_no)
ORDER BY d.dept_name, m.emp_no, s.salary
"""

SALARY_STATS_SQL = f"""
SELECT count(*) AS employee_count, min(salary) AS min_salary, max(salary) AS max_salary,
       CAST(floor((200 * sum(salary) + count(*)) / (2 * count(*))) / 100 AS DOUBLE) AS avg_salary,
       round(stddev_pop(salary), 2) AS stddev_salary,
       round(avg(salary) - stddev_pop(salary), 2) AS lower_bound,
       round(avg(salary) + stddev_pop(salary), 2) AS upper_bound
FROM ({CURRENT_SALARIES_SQL})
"""

SALARY_STATS_TRANSPOSED_SQL = f"""
UNPIVOT (SELECT CAST(COLUMNS(*) AS DOUBLE) FROM ({SALARY_STATS_SQL}))
ON employee_count, min_salary, max_salary, avg_salary, stddev_salary, lower_bound, upper_bound
INTO NAME statistic VALUE value
"""

SALARY_HISTOGRAM_SQL = f"""
WITH s AS (SELECT CAST(salary AS DOUBLE) AS x FROM ({CURRENT_SALARIES_SQL})),
b AS (SELECT CASE WHEN min(x) = max(x) THEN min(x) - 0.5 ELSE min(x) END AS lo,
             CASE WHEN min(x) = max(x) THEN max(x) + 0.5 ELSE max(x) END AS hi FROM s),
g AS (SELECT CAST(i AS INTEGER) AS bin, lo + i * ((hi - lo) / 50) AS lower,
             lo + (i + 1) * ((hi - lo) / 50) AS upper FROM range(50) t(i), b)
SELECT g.bin, g.lower, g.upper,
       count(s.x) AS salaries
FROM g LEFT JOIN s ON s.x >= g.lower AND (s.x < g.upper OR g.bin = 49)
GROUP BY g.bin, g.lower, g.upper
"""

SALARY_DESCRIBE_SQL = """
SELECT count(salary) AS count, avg(salary) AS mean, stddev_samp(salary) AS std,
       CAST(min(salary) AS DOUBLE) AS min, quantile_cont(salary, 0.25) AS q25,
       quantile_cont(salary, 0.5) AS q50, quantile_cont(salary, 0.75) AS q75,
       CAST(max(salary) AS DOUBLE) AS max
FROM salaries WHERE to_date = DATE '9999-01-01'
"""

HR_CURRENT_SNAPSHOT_SQL = f"""
WITH m AS (SELECT emp_no, list_sort(list_distinct(list(d.dept_name))) AS dept_names
           FROM ({CURRENT_DEPT_EMP_SQL}) e LEFT JOIN departments d USING (dept_no)
           GROUP BY emp_no),
s AS (SELECT emp_no, arg_max(salary, (from_date, salary)) AS current_salary,
             count(*) AS salary_rows
      FROM ({CURRENT_SALARIES_SQL}) GROUP BY emp_no)
SELECT m.emp_no, e.first_name, e.last_name, e.gender, e.hire_date, m.dept_names,
       s.current_salary, coalesce(s.salary_rows, 0) AS salary_rows
FROM m LEFT JOIN employees e USING (emp_no) LEFT JOIN s USING (emp_no)
"""

DEPARTMENT_SUMMARY_SQL = f"""
WITH mem AS (SELECT DISTINCT dept_no, emp_no FROM ({CURRENT_DEPT_EMP_SQL})),
h AS (SELECT dept_no, count(*) AS headcount FROM mem GROUP BY dept_no),
p AS (SELECT dept_no,
             CAST(floor((200 * sum(s.salary) + count(*)) / (2 * count(*))) / 100 AS DOUBLE)
             AS avg_salary
      FROM mem JOIN ({CURRENT_SALARIES_SQL}) s USING (emp_no) GROUP BY dept_no),
g AS (SELECT dept_no, count(DISTINCT emp_no) AS managers
      FROM ({CURRENT_DEPT_MANAGER_SQL}) GROUP BY dept_no)
SELECT d.dept_no, d.dept_name, coalesce(h.headcount, 0) AS headcount, p.avg_salary,
       coalesce(g.managers, 0) AS managers
FROM departments d LEFT JOIN h USING (dept_no) LEFT JOIN p USING (dept_no)
LEFT JOIN g USING (dept_no)
"""

SALARY_HISTORY_ANOMALIES_SQL = f"""
WITH st AS (SELECT emp_no, bool_or(to_date = DATE '9999-01-01') AS is_current
            FROM dept_emp GROUP BY emp_no),
n AS (SELECT emp_no, count(*) AS n FROM ({CURRENT_SALARIES_SQL}) GROUP BY emp_no),
j AS (SELECT st.emp_no, st.is_current, coalesce(n.n, 0) AS n FROM st LEFT JOIN n USING (emp_no))
SELECT emp_no,
       CASE WHEN is_current AND n = 0 THEN 'no current salary'
            WHEN is_current AND n >= 2 THEN 'several current salaries'
            WHEN NOT is_current AND n >= 1 THEN 'leaver with current salary' END AS issue,
       n AS current_salary_rows
FROM j WHERE issue IS NOT NULL
"""

SALARIES_APPEND_CHECKED_SQL = "SELECT DISTINCT * FROM salaries"

SALARY_GROWTH_BY_DEPARTMENT_SQL = """
WITH h AS (SELECT emp_no, arg_min(salary, from_date) AS a, arg_max(salary, from_date) AS b,
                  max(from_date) - min(from_date) AS days FROM salaries GROUP BY emp_no),
g AS (SELECT emp_no, CASE WHEN days >= 365 AND a > 0 AND b > 0
                          THEN pow(b / a, 365.0 / days) - 1 END AS growth FROM h),
m AS (SELECT DISTINCT dept_no, emp_no FROM dept_emp WHERE to_date = DATE '9999-01-01')
SELECT d.dept_no, d.dept_name, count(m.emp_no) AS members, count(growth) AS measured, 100 * avg(growth) AS growth_pct
FROM departments d LEFT JOIN m USING (dept_no) LEFT JOIN g ON g.emp_no = m.emp_no GROUP BY ALL
"""

DEPARTMENT_HEADCOUNT_HISTORY_SQL = """
WITH m AS (SELECT DISTINCT * FROM dept_emp),
e AS (SELECT year(from_date) AS y FROM m UNION ALL
      SELECT year(to_date) FROM m WHERE to_date <> DATE '9999-01-01'),
y AS (SELECT unnest(range((SELECT min(year(from_date)) FROM m), (SELECT max(y) FROM e) + 1)) AS year)
SELECT d.dept_no, d.dept_name, CAST(y.year AS INTEGER) AS year,
       count(*) FILTER (year(m.from_date) = y.year) AS joined,
       count(*) FILTER (year(m.to_date) = y.year AND m.to_date <> DATE '9999-01-01') AS left_count,
       count(*) FILTER (m.from_date <= make_date(y.year, 12, 31) AND m.to_date > make_date(y.year, 12, 31)) AS headcount
FROM departments d CROSS JOIN y LEFT JOIN m ON m.dept_no = d.dept_no GROUP BY ALL
"""
