"""Jobs over a folder of feeds: each takes (spark, root) and returns a DataFrame.

Where a job's result can be stated in SQL, ``sql/<job>.sql`` holds that
statement over the feeds registered as views under their table names; the
test-suite checks the job against it.  A statement may embed another job's
statement as a subquery by writing ``@other_job@`` on its own line.
"""

from __future__ import annotations

import re
from importlib import resources

_INCLUDE = re.compile(r"^@([a-z0-9_]+)@$", re.M)


def _raw_sql(name: str) -> str:
    return resources.files(__package__).joinpath("sql", f"{name}.sql").read_text()


def reference_sql(name: str) -> str:
    """The SQL statement stating what job ``name`` returns, with embedded statements expanded."""
    text = _raw_sql(name)
    while _INCLUDE.search(text):
        text = _INCLUDE.sub(lambda m: _raw_sql(m.group(1)).rstrip().rstrip(";"), text)
    return text


def reference_sql_names() -> list[str]:
    folder = resources.files(__package__).joinpath("sql")
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))
