"""The column functions as SQL functions, for jobs written in Spark SQL.

They are SQL-bodied temporary functions: Spark inlines each call as the
native expression it stands for, so they cost nothing over writing the
expression out and never run Python.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

SQL_FUNCTIONS = {
    "age_years": """(dob DATE, as_of DATE) RETURNS INT
RETURN CASE WHEN dob IS NULL OR dob > as_of THEN NULL
            ELSE year(as_of) - year(dob)
                 - CASE WHEN month(as_of) * 100 + day(as_of) < month(dob) * 100 + day(dob) THEN 1 ELSE 0 END
       END""",
    "line_total": """(quantity INT, unit_price DECIMAL(12,2)) RETURNS DECIMAL(18,2)
RETURN CAST(CAST(quantity AS DECIMAL(10,0)) * unit_price AS DECIMAL(18,2))""",
    "utc_date": """(ts TIMESTAMP) RETURNS DATE
RETURN date_from_unix_date(CAST(floor(unix_micros(ts) / 86400000000) AS INT))""",
    "normalized_email": """(email STRING) RETURNS STRING
RETURN nullif(lower(trim(email)), '')""",
    "normalized_phone": """(phone STRING) RETURNS STRING
RETURN CASE WHEN length(regexp_replace(phone, '[^0-9]', '')) < 7 THEN NULL
            ELSE regexp_replace(phone, '[^0-9]', '') END""",
}


def register_sql_functions(spark: SparkSession) -> list[str]:
    """Create the functions as temporary functions of the session."""
    for name, body in SQL_FUNCTIONS.items():
        spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {name}{body}")
    return list(SQL_FUNCTIONS)
