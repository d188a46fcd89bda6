"""What each job returns, stated a second time in DuckDB SQL. The tests compare the two.

``<job>.sql`` reads the input tables by name. It can also read the result of other files, which it names in
a line of the form ``-- uses: first, second``.
"""

import re
from importlib.resources import files


def names() -> list[str]:
    """The jobs that have a statement."""
    found = (entry.name for entry in files(__name__).iterdir())
    return sorted(name.removesuffix(".sql") for name in found if name.endswith(".sql"))


def build_statement(name: str) -> str:
    """A job's SQL as one statement that needs only the input tables."""
    steps: dict[str, str] = {}

    def add(step: str) -> None:
        text = files(__name__).joinpath(f"{step}.sql").read_text(encoding="utf-8")
        for line in re.findall(r"^-- uses: (.+)$", text, re.MULTILINE):
            for used in line.split(", "):
                add(used)
        steps.setdefault(step, text)

    add(name)
    definitions = ",\n".join(f"{step} AS (\n{text})" for step, text in steps.items())
    return f"WITH {definitions}\nSELECT * FROM {name}"
