"""Reference SQL for DuckDB, keyed by query name, gathered from the job modules."""

from tidewater.plans import emissions, positions

ORACLE_SQL: dict[str, str] = {**emissions.ORACLE_SQL, **positions.ORACLE_SQL}
