"""Reference queries in DuckDB SQL that define each job's expected output.

Each package keeps its queries in its own `sql` directory, one file per job. The queries read source
tables by name and use plain, unoptimized joins, so they are easy to review. Tests compare the Spark
jobs against them; the jobs themselves never run them.
"""

from pathlib import Path

_HERE = Path(__file__).parent


def load_job_sql(job_name: str, root: Path = _HERE.parent) -> str:
    """Load a job's query from the `sql` directory of a package under `root` and prepend the shared CTEs."""
    (path,) = root.glob(f"*/sql/{job_name}.sql")
    return with_shared_ctes(path.read_text(encoding="utf-8"))


def jobs_with_sql(root: Path = _HERE.parent) -> list[str]:
    """Return the sorted names of the jobs under `root` that have a reference query."""
    return sorted(path.stem for path in root.glob("*/sql/*.sql"))


def with_shared_ctes(query: str) -> str:
    """Prepend the shared CTEs, such as `clean_orders`, to `query`."""
    shared_ctes = (_HERE / "shared_definitions.sql").read_text(encoding="utf-8")
    return f"{shared_ctes}\nSELECT * FROM (\n{query})"
