"""Reports over staff, their departments and their reporting lines.

Department codes on staff rows are text and may be padded, unknown or not
numeric; they are joined to ``departments.dept_id`` after trimming and
reading them as integers, so a bad code simply matches nothing.
``departments`` is a fixed list of a few dozen rows, small enough to ship
to every task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.functions.text import upper_unicode
from tallyspark.operators import aggregate, hierarchy, ordering, relational, window
from tallyspark.session import scratch_path
from tallyspark.sinks.writers import key_value_line, write_text_lines
from tallyspark.sources import catalog
from tallyspark.sources.files import read_table

STAFF = "staff"
DEPARTMENTS = "departments"

# Salary bands: first rule that holds wins; below the last bound no band.
SALARY_BANDS = [(100000, "high"), (50000, "mid")]


def _staff(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, STAFF)


def _departments(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, DEPARTMENTS)


def _dept_condition(staff: DataFrame, departments: DataFrame):
    return relational.int_code(staff["emp_dept_id"]) == departments["dept_id"]


def staff_department_join(spark: SparkSession, data_dir: str, how: str) -> DataFrame:
    """Staff joined to departments by trimmed integer code (any join type).

    Spark sends the short department list to the staff, which stay where they
    are. For ``right`` and ``full``, the departments that no employee names are
    added to an inner or left join, so that staff need not be gathered by
    department.
    """
    staff = _staff(spark, data_dir).select("emp_id", "name", "emp_dept_id")
    depts = _departments(spark, data_dir)
    joined = staff.join(depts, _dept_condition(staff, depts), {"right": "inner", "full": "left"}.get(how, how))
    if how not in ("right", "full"):
        return joined
    codes = staff.select("emp_dept_id").distinct()
    empty = depts.join(codes, _dept_condition(codes, depts), "left_anti")
    return joined.unionByName(empty, allowMissingColumns=True)


def join_inner(spark: SparkSession, data_dir: str) -> DataFrame:
    """Employees with the department they belong to, where it exists."""
    return staff_department_join(spark, data_dir, "inner")


def join_left(spark: SparkSession, data_dir: str) -> DataFrame:
    """All employees, with their department where one exists."""
    return staff_department_join(spark, data_dir, "left")


def join_right(spark: SparkSession, data_dir: str) -> DataFrame:
    """All departments, with every employee belonging to each."""
    return staff_department_join(spark, data_dir, "right")


def join_full(spark: SparkSession, data_dir: str) -> DataFrame:
    """All employees and all departments, paired where they match."""
    return staff_department_join(spark, data_dir, "full")


def _staff_filtered_by_department(spark: SparkSession, data_dir: str, how: str) -> DataFrame:
    staff = _staff(spark, data_dir)
    depts = _departments(spark, data_dir).select("dept_id")
    return staff.join(depts, _dept_condition(staff, depts), how)


def join_semi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Employees whose department code names an existing department."""
    return _staff_filtered_by_department(spark, data_dir, "left_semi")


def join_anti(spark: SparkSession, data_dir: str) -> DataFrame:
    """Employees whose department code is missing or names no department."""
    return _staff_filtered_by_department(spark, data_dir, "left_anti")


def join_cross(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every pairing of an employee with a department (fixed department list)."""
    staff = _staff(spark, data_dir).select("emp_id")
    depts = _departments(spark, data_dir).select("dept_id")
    return relational.cross_pairs(staff, depts)


# Employee-to-department join as SQL over session views, in both spellings.
STAFF_DEPARTMENT_SQL = """
SELECT s.emp_id, s.name, d.dept_name
FROM staff_view s JOIN departments_view d
  ON try_cast(trim(s.emp_dept_id) AS INT) = d.dept_id
"""
STAFF_DEPARTMENT_COMMA_SQL = """
SELECT s.emp_id, s.name, d.dept_name
FROM staff_view s, departments_view d
WHERE try_cast(trim(s.emp_dept_id) AS INT) = d.dept_id
"""


def join_sql(spark: SparkSession, data_dir: str, comma_form: bool = False) -> DataFrame:
    """The employee-to-department join written as SQL over registered views."""
    _staff(spark, data_dir).createOrReplaceTempView("staff_view")
    _departments(spark, data_dir).createOrReplaceTempView("departments_view")
    return spark.sql(STAFF_DEPARTMENT_COMMA_SQL if comma_form else STAFF_DEPARTMENT_SQL)


def collect_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Names of all employees per department code, as a sorted list and joined text."""
    return aggregate.collect_by_key(
        _staff(spark, data_dir), "emp_dept_id", "name", "names", "names_joined", ","
    )


def staff_with_superior(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each employee with the name of their direct superior (when one exists)."""
    paired = relational.pair_with_parent(
        _staff(spark, data_dir).select("emp_id", "name", "superior_emp_id"),
        "emp_id",
        "superior_emp_id",
        ["name"],
        prefix="superior_",
    )
    return paired.select("emp_id", "name", "superior_emp_id", "superior_name")


def staff_team_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per employee, the head count and salaries of everyone below, over all levels."""
    below = hierarchy.totals_below(read_table(spark, data_dir, "staff"), "emp_id", "superior_emp_id", "salary")
    names = {"node": "emp_id", "children": "direct_reports", "n": "all_reports", "total": "team_salary"}
    return below.select(*[F.col(c).alias(name) for c, name in names.items()])


def staff_reporting_chain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every employee with each superior above them and the levels between."""
    return hierarchy.ancestors(
        _staff(spark, data_dir), "emp_id", "superior_emp_id", "emp_id", "ancestor_emp_id", "depth"
    )


def group_size_per_row(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each employee with the head count of their department code (exact text)."""
    staff = _staff(spark, data_dir).select("emp_id", "emp_dept_id")
    return window.group_size_per_row(staff, "emp_dept_id", "dept_head_count")


def case_when_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each employee's salary with its band; no band when no rule applies."""
    staff = _staff(spark, data_dir)
    band = relational.label_by_rules([(F.col("salary") >= bound, label) for bound, label in SALARY_BANDS])
    return staff.select("emp_id", "salary", band.alias("salary_band"))


def uppercase_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Employee names in upper case."""
    staff = _staff(spark, data_dir)
    return staff.select("emp_id", upper_unicode(F.col("name")).alias("name_upper"))


def max_with_ties(spark: SparkSession, data_dir: str) -> DataFrame:
    """The highest salary with every employee earning it."""
    staff = _staff(spark, data_dir).select("salary", F.col("emp_id").alias("emp_ids"), F.col("name").alias("names"))
    return ordering.extreme_with_ties(staff, "salary", ["emp_ids", "names"], highest=True)


def min_with_ties(spark: SparkSession, data_dir: str) -> DataFrame:
    """The lowest salary with every employee earning it."""
    staff = _staff(spark, data_dir).select("salary", F.col("emp_id").alias("emp_ids"), F.col("name").alias("names"))
    return ordering.extreme_with_ties(staff, "salary", ["emp_ids", "names"], highest=False)


def replicate_rows(spark: SparkSession, data_dir: str, copies: int = 3) -> DataFrame:
    """Every department row ``copies`` times."""
    return relational.replicate_rows(_departments(spark, data_dir), copies)


def sink_text(spark: SparkSession, data_dir: str, path: str | None = None, form: str = "k,v") -> DataFrame:
    """Write ``emp_id,name`` text lines (failing if the path exists) and read them back."""
    out = path or scratch_path(spark, "staff-lines")
    staff = _staff(spark, data_dir)
    write_text_lines(staff.select(key_value_line(F.col("emp_id"), F.col("name"), form).alias("line")), out)
    return spark.read.text(out).withColumnRenamed("value", "line")


def share_staff_view(spark: SparkSession, data_dir: str) -> str:
    """Expose staff as an application-wide view; returns its qualified name."""
    return catalog.share_view(_staff(spark, data_dir), "staff_shared")


# --- the same reports stated in plain SQL over ``staff`` and ``departments``
# (DuckDB dialect; used to check the Spark plans above) ---

_DEPT_CODE = "TRY_CAST(trim(s.emp_dept_id) AS INTEGER)"
_PAIR_COLUMNS = "s.emp_id, s.name, s.emp_dept_id, d.dept_id, d.dept_name"
STAFF_DEPARTMENT_INNER_SQL = f"SELECT {_PAIR_COLUMNS} FROM staff s JOIN departments d ON {_DEPT_CODE} = d.dept_id"
STAFF_DEPARTMENT_LEFT_SQL = f"SELECT {_PAIR_COLUMNS} FROM staff s LEFT JOIN departments d ON {_DEPT_CODE} = d.dept_id"
STAFF_DEPARTMENT_RIGHT_SQL = f"SELECT {_PAIR_COLUMNS} FROM staff s RIGHT JOIN departments d ON {_DEPT_CODE} = d.dept_id"
STAFF_DEPARTMENT_FULL_SQL = f"SELECT {_PAIR_COLUMNS} FROM staff s FULL JOIN departments d ON {_DEPT_CODE} = d.dept_id"
STAFF_WITH_DEPARTMENT_SQL = (
    f"SELECT s.* FROM staff s WHERE EXISTS (SELECT 1 FROM departments d WHERE {_DEPT_CODE} = d.dept_id)"
)
STAFF_WITHOUT_DEPARTMENT_SQL = (
    f"SELECT s.* FROM staff s WHERE NOT EXISTS (SELECT 1 FROM departments d WHERE {_DEPT_CODE} = d.dept_id)"
)
STAFF_DEPARTMENT_PAIRS_SQL = "SELECT s.emp_id, d.dept_id FROM staff s CROSS JOIN departments d"
STAFF_DEPARTMENT_NAMES_SQL = (
    f"SELECT s.emp_id, s.name, d.dept_name FROM staff s JOIN departments d ON {_DEPT_CODE} = d.dept_id"
)
NAMES_PER_DEPARTMENT_SQL = """
SELECT emp_dept_id, list_sort(list(name)) AS names, array_to_string(list_sort(list(name)), ',') AS names_joined
FROM staff GROUP BY emp_dept_id
"""
STAFF_WITH_SUPERIOR_SQL = """
SELECT s.emp_id, s.name, s.superior_emp_id, b.name AS superior_name
FROM staff s JOIN staff b ON s.superior_emp_id = b.emp_id
"""
REPORTING_CHAIN_SQL = """
WITH RECURSIVE chain(emp_id, ancestor_emp_id, depth, path) AS (
  SELECT s.emp_id, s.superior_emp_id, 1, [s.emp_id, s.superior_emp_id]
  FROM staff s JOIN staff b ON s.superior_emp_id = b.emp_id
  WHERE s.superior_emp_id <> s.emp_id
  UNION ALL
  SELECT c.emp_id, s.superior_emp_id, c.depth + 1, list_append(c.path, s.superior_emp_id)
  FROM chain c JOIN staff s ON s.emp_id = c.ancestor_emp_id
  JOIN staff b ON s.superior_emp_id = b.emp_id
  WHERE NOT list_contains(c.path, s.superior_emp_id)
)
SELECT emp_id, ancestor_emp_id, CAST(depth AS INTEGER) AS depth FROM chain
"""
HEAD_COUNT_SQL = """
SELECT emp_id, emp_dept_id, count(*) OVER (PARTITION BY emp_dept_id) AS dept_head_count FROM staff
"""
SALARY_BAND_SQL = """
SELECT emp_id, salary,
       CASE WHEN salary >= 100000 THEN 'high' WHEN salary >= 50000 THEN 'mid' END AS salary_band
FROM staff
"""
UPPER_NAMES_SQL = "SELECT emp_id, upper(name) AS name_upper FROM staff"
TOP_EARNERS_SQL = """
SELECT salary, list_sort(list(emp_id)) AS emp_ids, list_sort(list(name)) AS names
FROM staff WHERE salary = (SELECT max(salary) FROM staff) GROUP BY salary
"""
LOWEST_EARNERS_SQL = """
SELECT salary, list_sort(list(emp_id)) AS emp_ids, list_sort(list(name)) AS names
FROM staff WHERE salary = (SELECT min(salary) FROM staff) GROUP BY salary
"""
DEPARTMENTS_THRICE_SQL = "SELECT d.* FROM departments d, range(3)"
STAFF_LINES_SQL = "SELECT CAST(emp_id AS VARCHAR) || ',' || name AS line FROM staff"
TEAM_COST_SQL = """
WITH RECURSIVE up AS (
  SELECT s.emp_id AS e, p.emp_id AS a FROM staff s JOIN staff p ON p.emp_id = s.superior_emp_id
  UNION
  SELECT up.e, p.emp_id FROM up JOIN staff s ON s.emp_id = up.a JOIN staff p ON p.emp_id = s.superior_emp_id
)
SELECT s.emp_id, (SELECT count(*) FROM staff d WHERE d.superior_emp_id = s.emp_id AND d.emp_id <> s.emp_id) AS direct_reports,
       count(b.emp_id) AS all_reports, CAST(coalesce(sum(b.salary), 0) AS BIGINT) AS team_salary
FROM staff s LEFT JOIN up ON up.a = s.emp_id AND up.e <> s.emp_id LEFT JOIN staff b ON b.emp_id = up.e
GROUP BY s.emp_id
"""
