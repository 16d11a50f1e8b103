"""Expected job results, defined independently as DuckDB SQL queries over tables with the same names.

``<job>.sql`` is the reference query for the job function of that name. A ``{{name}}`` placeholder expands to
``shared/<name>.sql``. Jobs that decompress gzip, return estimates or have nondeterministic record order have no query.
"""

import re
from collections.abc import Callable
from importlib.resources import files


def has_expected_sql(job: Callable) -> bool:
    return (files(__name__) / f"{job.__name__}.sql").is_file()


def load_expected_sql(job: Callable) -> str:
    return _expand_sql_template(job.__name__)


def _expand_sql_template(name: str) -> str:
    template = (
        files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8").strip()
    )
    return re.sub(
        r"\{\{(\w+)\}\}",
        lambda match: _expand_sql_template(f"shared/{match[1]}"),
        template,
    )
