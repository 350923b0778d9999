"""Reference implementations of the queries in plain DuckDB SQL over the ledger tables.

Each SQL file is named after its query and stored in the adjacent ``sql`` folder. It favors obvious
correctness over speed, and the tests compare the query's result against it. A ``$name`` placeholder
expands to the SQL file of that name, from the same folder or elsewhere in the library.
"""

import inspect
from collections.abc import Callable
from pathlib import Path
from string import Template


def load_equivalent_sql(query: Callable) -> str | None:
    """Return the query's reference SQL, or ``None`` if it has no SQL equivalent."""
    path = Path(inspect.getfile(query)).parent / "sql" / f"{query.__name__}.sql"
    return _render_template(path) if path.exists() else None


def _render_template(path: Path) -> str:
    template = Template(path.read_text(encoding="utf-8"))
    sql_paths = [*Path(__file__).parent.rglob("*.sql"), *path.parent.glob("*.sql")]
    paths_by_name = {sql_path.stem: sql_path for sql_path in sql_paths}
    substitutions = {
        name: _render_template(paths_by_name[name])
        for name in template.get_identifiers()
    }
    return template.substitute(substitutions)
