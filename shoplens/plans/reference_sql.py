"""Reference SQL for DuckDB that states what each batch job returns.

Each ``sql/<job>.sql`` file computes one job's result over the raw tables,
registered as views under their table names.  A file that starts with
``-- @uses NAME`` is prefixed with the shared common table expressions in
``sql/_NAME.sql``.  ``{param}`` placeholders take the job's parameters, which
default to the job's own defaults.
"""

from __future__ import annotations

import inspect
from importlib import resources

from shoplens.functions.timekeys import previous_day
from shoplens.plans import catalog

_SQL_PACKAGE = "shoplens.plans.sql"


def _read(name: str) -> str:
    return resources.files(_SQL_PACKAGE).joinpath(f"{name}.sql").read_text()


def available() -> list[str]:
    """Names of the jobs with reference SQL."""
    names = []
    for entry in resources.files(_SQL_PACKAGE).iterdir():
        if entry.name.endswith(".sql") and not entry.name.startswith("_"):
            names.append(entry.name[:-4])
    return sorted(names)


def _defaults(job_name: str) -> dict:
    job = catalog.JOBS.get(job_name)
    if job is None:
        return {}
    params = inspect.signature(job).parameters
    return {k: p.default for k, p in params.items() if p.default is not inspect.Parameter.empty}


def render(name: str, **params) -> str:
    """The complete SQL of job ``name`` with its parameters filled in."""
    body = _read(name)
    preludes = []
    lines = body.splitlines()
    while lines and lines[0].startswith("-- @uses "):
        preludes.extend(lines.pop(0)[len("-- @uses "):].split())
    body = "\n".join(lines)
    values = {**_defaults(name), **params}
    if "day" in values:
        values.setdefault("yesterday", previous_day(values["day"]))
    if preludes:
        ctes = ",\n".join(_read(f"_{p}").strip() for p in preludes)
        stripped = body.lstrip()
        if stripped.upper().startswith("WITH "):
            body = "WITH " + ctes + ",\n" + stripped[5:]
        else:
            body = "WITH " + ctes + "\n" + body
    for key, value in values.items():
        body = body.replace("{" + key + "}", str(value))
    return body
