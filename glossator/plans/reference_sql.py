"""Reference SQL for the deterministic jobs, for checking them with another engine.

Each ``sql/<name>.sql`` file states in plain SQL (DuckDB dialect, over views named
after the corpus tables) what one job returns.  They are test oracles, not part of
the Spark execution path.
"""

from __future__ import annotations

import os

SQL_DIR = os.path.join(os.path.dirname(os.path.abspath(__file__)), "sql")


def reference_sql(name: str) -> str:
    with open(os.path.join(SQL_DIR, f"{name}.sql"), encoding="utf-8") as f:
        return f.read()


# Job name -> reference SQL file that states its result.
JOB_SQL = {
    "corpus_statistics": "gold_corpus_size",
    "profile_facts": "fact_profile",
    "resolve_entities": "entity_members",
    "nest_by_interval": "extent_nesting",
    "merge_attributes": "attribute_slots",
    "select_facts": "fact_modes",
    "expand_job_titles": "position_lemmas",
    "profile_entities": "entity_profile",
    "top_person_names": "frequent_last_names",
}
