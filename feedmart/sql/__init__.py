"""Reference SQL (DuckDB dialect) stating what several jobs return.

Each `<job>.sql` file is a query over the delivered tables registered as views by name
(`listing_rows`, `country_codes`, `feed_lines`, `export_lines`, `job_runs`,
`status_lines`, `landed_files`). A `{{name}}` marker is replaced by the text of `name.sql`, so shared
steps such as the summary rows are written once. The tests run each file in DuckDB and
compare its rows with the Spark job's.
"""

from __future__ import annotations

import re
from pathlib import Path

HERE = Path(__file__).parent


def _expand(text: str, depth: int = 0) -> str:
    if depth > 5:
        raise ValueError("reference SQL includes nest too deeply")
    return re.sub(
        r"\{\{(\w+)\}\}",
        lambda m: "(" + _expand((HERE / f"{m.group(1)}.sql").read_text(), depth + 1) + ")",
        text,
    )


def reference_sql() -> dict[str, str]:
    """Job name -> DuckDB SQL text, for every job with a reference query."""
    out = {}
    for path in sorted(HERE.glob("*.sql")):
        if path.stem.startswith("part_"):
            continue
        out[path.stem] = _expand(path.read_text()).strip().rstrip(";")
    return out
