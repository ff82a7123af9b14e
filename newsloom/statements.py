"""What the jobs return, stated in plain DuckDB SQL over the landed tables.

Each statement is a ``.sql`` file beside the code that computes the same rows, and the tests hold the two against each
other. A line ``-- uses <name>`` lets a statement select from another one.
"""

import re
from pathlib import Path

STATEMENT_FILES = {
    path.stem: path for path in sorted(Path(__file__).parent.rglob("*.sql"))
}


def load_statement(name: str) -> str:
    """The statement of that name as one self-contained query."""
    text = STATEMENT_FILES[name].read_text(encoding="utf-8")
    used = re.findall(r"^-- uses (\w+)$", text, re.MULTILINE)
    if not used:
        return text
    relations = ",\n".join(
        f"{other} AS MATERIALIZED (\n{load_statement(other)})" for other in used
    )
    return f"WITH {relations}\nSELECT * FROM (\n{text})\n"
