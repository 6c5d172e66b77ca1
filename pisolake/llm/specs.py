"""Reference SQL for the corpus jobs, used to validate their output on a sample with DuckDB."""

from importlib.resources import files


def load_corpus_sql(job_name: str) -> str:
    """Load a job's reference query, which expects each table as a view with the same name."""
    return (files("pisolake.llm") / "sql" / f"{job_name}.sql").read_text(
        encoding="utf-8"
    )
