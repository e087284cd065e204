"""Reference SQL (DuckDB dialect) for jobs whose result plain SQL can state.

Each file `<job>.sql` sits beside the module that implements the job and reads
views named after the raw tables. The tests run it over the same tables and
compare its result with the Spark job's. `{{job}}` in a file stands for the result
of another job with reference SQL.
"""

from __future__ import annotations

import glob
import os
import re

PACKAGE_DIR = os.path.dirname(__file__)


def reference_sql() -> dict[str, str]:
    """Job name -> SQL text, for every .sql file in the package."""
    out = {}
    for path in sorted(glob.glob(os.path.join(PACKAGE_DIR, "**", "*.sql"), recursive=True)):
        with open(path, encoding="utf-8") as fh:
            out[os.path.splitext(os.path.basename(path))[0]] = fh.read()

    def whole(sql: str) -> str:
        return re.sub(r"\{\{(\w+)\}\}", lambda job: f"({whole(out[job[1]])})", sql)

    return {job: whole(sql) for job, sql in out.items()}
